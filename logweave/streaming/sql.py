"""Any SQL text as a continuous query over declared streams."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.plans.payloads import decode_pageviews
from logweave.session import new_run_dir
from logweave.streaming import runner

VIEWS_BY_PAGE = """SELECT pageid, COUNT(*) AS views, MAX(viewtime) AS last_viewtime
FROM pageviews WHERE pageid IS NOT NULL GROUP BY pageid EMIT CHANGES"""


def declare_pageviews(log: DataFrame, name: str = "pageviews") -> None:
    """Declare the page views of a live log as a stream that SQL can name, each stored record once."""
    records = runner.subscribe(log, ["pageviews"])
    decode_pageviews(records)[0].select("viewtime", "userid", "pageid").createOrReplaceTempView(name)


def continuous_sql(spark: SparkSession, sql: str, checkpoint: str, out: str, available_now: bool = True):
    """Run a SELECT over declared streams and keep its result current under ``out``.

    A query with GROUP BY writes its whole result with each batch, any other
    query the rows that are new. A closing ``EMIT CHANGES`` is allowed.
    ``current_result`` reads the result; a restart goes on from the checkpoint.
    """
    query = spark.sql(re.sub(r"\s+EMIT\s+CHANGES\s*;?\s*\Z", "", sql, flags=re.IGNORECASE))

    def write(mode: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            runner.batch_writer(f"{out}/{mode}")(batch, batch_id)
        return runner.run(query, checkpoint, mode=mode, foreach_batch=handle, available_now=available_now)

    try:
        return write("complete")
    except AnalysisException as e:
        if "OUTPUT_MODE" not in (e.getCondition() or ""):
            raise
        return write("append")


def current_result(spark: SparkSession, out: str) -> DataFrame:
    """The result of ``continuous_sql`` as of its last batch."""
    from logweave.session import stored

    whole = stored(lambda: runner.read_batches(spark, f"{out}/complete"))
    if whole is None:
        return runner.read_batches(spark, f"{out}/append").drop("batch_id")
    return whole.filter(F.col("batch_id") == whole.agg(F.max("batch_id")).first()[0]).drop("batch_id")


def run_continuous_sql(spark: SparkSession, data_dir: str, sql: str = VIEWS_BY_PAGE) -> DataFrame:
    base = new_run_dir(spark, "continuous-sql")
    declare_pageviews(runner.table_stream(spark, data_dir, "topic_log"))
    continuous_sql(spark, sql, f"{base}/checkpoint", f"{base}/out")
    return current_result(spark, f"{base}/out")
