"""Tables that grow with the documents must not pass through the driver."""

from panelcast.llm import simhash
from panelcast.llm.components import _pointed


def test_joins_of_near_duplicates_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, f"one two three four five {i // 2}") for i in range(20)], "doc_id long, text string")
    links = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long")
    for df in (simhash.near_duplicates(docs), simhash.keep_one_of_each(docs), _pointed(links, links.select("a", "b").toDF("a", "least"))):
        df.collect()
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
