"""Streams that continue a store under an old or a new checkpoint."""

import datetime as dt

from periodwise.streaming import state


def test_new_checkpoint_adds_to_the_store(spark, tmp_path):
    schema = "ticker string, period_label string, shares_outstanding_eop string, load_date timestamp"
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")

    def land(*labels):
        rows = [(ticker, label, "1", dt.datetime(2026, 1, 1)) for ticker, label in labels]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)

    def run(checkpoint):
        source = spark.readStream.schema(schema).parquet(landing)
        state.latest_available_stream(spark, source, store, str(tmp_path / checkpoint)).awaitTermination()
        return {r.ticker: str(r.latest) for r in state.read_current(spark, store).collect()}

    land(("A", "Mar24"))
    assert run("first") == {"A": "2024-03-01"}
    land(("B", "Jun24"))
    assert run("first") == {"A": "2024-03-01", "B": "2024-06-01"}
    land(("A", "Sep24"))
    assert run("second") == {"A": "2024-09-01", "B": "2024-06-01"}
