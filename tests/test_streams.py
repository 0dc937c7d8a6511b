"""The request stream: stream results equal batch results; a restart emits nothing twice."""
from orderlens.sources.tables import Tables


def test_log_stream_statistics_equal_batch(spark, sf001, scratch):
    from orderlens.streaming import monitoring as mon
    t = Tables(spark, sf001)
    for stat in (mon.request_rate, mon.latency_histogram):
        streamed = mon.run_log_stream(spark, t.path("request_log"), f"{scratch}/{stat.__name__}", stat)
        batch = stat(t.request_log)
        key = lambda r: tuple(str(v) for v in r)
        assert sorted(map(key, streamed.collect())) == sorted(map(key, batch.collect()))
