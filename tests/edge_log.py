"""A seventeen-row invented check-in log that pins down the cleaning and feature rules.

Every row is made up for the tests; seq is the line order.
"""

from panelcast.sources.io import CHECKIN_SCHEMA

EDGE_ROWS = [
    ("a", None, "female", "US", "2018-12-29", "1", "Symptom", "Fatigue", "1"),
    ("a", "34", "female", "US", "2018-12-29", "2", "Symptom", "Headache", "3"),
    ("a", "34", "female", "US", "2018-12-29", "99", "Symptom", "Headache", "3"),
    ("a", "34", "female", "US", "2018-12-29", "3", "Weather", "humidity", "80"),
    ("a", "34", "female", "US", "2018-12-29", "4", "Weather", "icon", "rain"),
    ("a", "34", "female", "US", "2018-12-30", "5", "Treatment", "Ibuprofen", "200mg"),
    ("a", "34", "female", "US", "2018-12-31", "1", "Symptom", "Fatigue", "4"),
    ("a", "34", "female", "US", "2018-12-31", "6", "Condition", "Anxiety", "2"),
    ("a", "34", "female", "US", "2018-12-31", "7", "Condition", "Migraine", "n/a"),
    ("a", "35", "female", "US", "2019-01-01", "1", "Symptom", "Fatigue", "3"),
    ("a", "35", "female", "US", "2019-01-02", "1", "Symptom", "Fatigue", "1"),
    ("a", "35", "female", "US", "2019-01-05", "1", "Symptom", "Fatigue", "0"),
    ("b", "2018", None, "NA", "2019-01-01", "1", "Symptom", "Fatigue", "2f"),
    ("b", "40", "male", "NA", "2019-01-02", "1", "Symptom", "Fatigue", "1"),
    ("b", "40", "male", "NA", "2019-01-02", "8", "Food", "tea", None),
    ("b", "40", "male", "NA", "2019-02-30", "9", "Tag", "tired", None),
    ("c", "5", "other", None, "2019-01-03", "10", "HBI", "HBI", "12"),
]


def edge_log(spark):
    rows = [(i + 1, *r) for i, r in enumerate(EDGE_ROWS)]
    return spark.createDataFrame(rows, CHECKIN_SCHEMA)

