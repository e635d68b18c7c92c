"""Physical plans: work stays in the JVM, parses once, prunes and pushes down."""

from __future__ import annotations

from pyspark.sql import functions as F

from changeflow.operators import documents as D
from changeflow.operators import envelopes as E
from changeflow.operators.latest import latest_per_key
from changeflow.plans import change_log
from changeflow.streaming.splitter import classify_batch


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_splitter_batch_is_one_parse_and_no_python(spark, data_dir):
    batch = change_log(spark, data_dir).repartition(8)
    plan = plan_text(classify_batch(batch, E.table_is(["t_province"])))
    assert plan.count("parseJson") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Only the repartition of the test input shuffles.
    assert plan.count("Exchange") == 1


def test_topic_filter_and_columns_reach_the_scan(spark, data_dir):
    df = change_log(spark, data_dir).select("partition", "offset")
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,shop_binlog)]" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan


def test_latest_per_key_combines_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("o"), F.col("id").alias("v"))
    plan = plan_text(latest_per_key(df, ["k"], ["o"], ["v"]))
    assert "partial_max_by" in plan


def test_page_is_a_top_k(spark):
    docs = spark.range(100).select(F.col("id").cast("string").alias("doc_id"), (F.col("id") % 7).cast("float").alias("score"))
    plan = plan_text(D.sort_page(docs, "score", True, 10, 20))
    assert "TakeOrderedAndProject" in plan


def test_search_on_the_two_movie_example(spark):
    # Two made-up movie documents: a Latin title and a Han title.
    docs = spark.createDataFrame(
        [
            ("1", 11, "the lighthouse keeper", 6.5, [(41, "Ada Brook")]),
            ("2", 12, "海边书店", 7.5, [(42, "林小雨")]),
        ],
        "doc_id string, id bigint, name string, score float, actors array<struct<id:int,name:string>>",
    )
    hits = D.search(docs, "书店", "林小雨").collect()
    assert [(r["doc_id"], r["highlight"]) for r in hits] == [("2", "海边<em>书</em><em>店</em>")]
    red = spark.createDataFrame([("a", "Red, bored RED-red")], "doc_id string, name string")
    from changeflow.functions.text import highlight

    assert red.select(highlight(F.col("name"), "red")).first()[0] == "<em>Red</em>, bored <em>RED</em>-<em>red</em>"
    assert D.match(red, "bore").count() == 0 and D.match(red, "BORED").count() == 1
