"""Column roles, feature sets and default parameters of the health check-in domain."""

from __future__ import annotations

import datetime as _dt

# Raw string columns of the check-in export, in export order (seq is added by the loader).
RAW_COLUMNS = (
    "user_id", "age", "sex", "country", "checkin_date",
    "trackable_id", "trackable_type", "trackable_name", "trackable_value",
)
# Columns that define a repeated row: every raw string column except trackable_id.
DEDUP_COLUMNS = (
    "user_id", "age", "sex", "country", "checkin_date",
    "trackable_type", "trackable_name", "trackable_value",
)

SYMPTOM, CONDITION, TREATMENT, FOOD, TAG, WEATHER, HBI = (
    "Symptom", "Condition", "Treatment", "Food", "Tag", "Weather", "HBI",
)
# Entry types whose names are ranked in the profile (HBI is left out).
MAIN_TYPES = (SYMPTOM, CONDITION, TREATMENT, FOOD, TAG, WEATHER)

# Weather readings that become panel columns (the text reading 'icon' does not).
ENV = ("temperature_max", "temperature_min", "humidity", "pressure", "precip_intensity")
PANEL_WEATHER_ORDER = ("humidity", "precip_intensity", "pressure", "temperature_max", "temperature_min")

HIST4 = ("sym_mean", "lag1_sym", "lag2_sym", "lag3_sym")
HIST_ROLL = HIST4 + ("roll3_sym",)
HIST_TREND = HIST4 + ("sym_trend",)
BEHAV = ("sym_count", "log1p_sym_count", "cond_mean", "treat_count", "food_count", "tag_count")
DEMO = ("age",)
# Base features: history, logging behaviour, weather and age.
BASE = HIST4 + ("sym_count", "cond_mean", "treat_count", "food_count", "tag_count") + ENV + DEMO
# Features of the modelling script: base plus the trailing mean and the weekday.
SCRIPT = HIST4 + ("roll3_sym", "sym_count", "cond_mean", "treat_count", "food_count", "tag_count") + ENV + ("age", "dow")
# Features of the final model: base plus the symptom trend and the log count.
MODEL = BASE + ("sym_trend", "log1p_sym_count")
# Features of the impact report: script features plus trend and log count.
REPORT = SCRIPT + ("sym_trend", "log1p_sym_count")
CATEGORICAL = ("sex", "country")

# Blocks used when asking which kind of input carries the signal.
CHANGE_BLOCKS = {
    "history": HIST_TREND,
    "behaviour": BEHAV,
    "environment": ENV,
    "demographic": DEMO,
    "all": MODEL,
}

TARGET = "target"
DELTA = "delta"
CUTOFF = _dt.date(2019, 1, 1)
AGE_LO, AGE_HI = 5.0, 120.0
SEED = 42
N_FOLDS = 5
DIRECTION_BAND = 0.25
RIDGE_ALPHA = 1.0
LASSO_ALPHA = 0.001
RIDGE_SWEEP = (0.1, 0.3, 1.0, 3.0, 10.0, 30.0, 100.0)
PROFILE_AS_OF = _dt.date(2019, 12, 31)

# Severity bands used to pick explanatory example rows: (label, lower edge exclusive, upper edge inclusive).
SEVERITY_BANDS = (("calm", -0.1, 0.5), ("mild", 0.5, 1.5), ("moderate", 1.5, 2.5), ("high", 2.5, 4.1))

PANEL_COLUMNS = (
    "user_id", "date", "sym_count", "sym_mean", "sym_max", "cond_count", "cond_mean",
    "treat_count", "food_count", "tag_count",
) + PANEL_WEATHER_ORDER + ("age", "sex", "country")

FEATURE_ROW_COLUMNS = (
    "user_id", "date", "target", "sym_mean", "lag1_sym", "lag2_sym", "lag3_sym", "roll3_sym",
    "sym_count", "cond_mean", "treat_count", "food_count", "tag_count",
) + ENV + ("age", "dow")
