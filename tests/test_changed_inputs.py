"""Jobs that build on what they kept start afresh when a table that they take as fixed has changed."""

from invoicemart.plans import jobs
from invoicemart.session import job_dir
from tests.helpers import raw_lines

LINE = ("1", "10001", "RED CUP", 1, "2010-01-05 09:00:00", "2.00", "a")


def test_new_lines_under_an_old_path_give_a_new_history(spark, scratch):
    for country in ("France", "Japan"):
        raw_lines(spark, [(*LINE, country)]).write.mode("overwrite").parquet(f"{scratch}/invoice_lines.parquet")
        place = job_dir(spark, "customer-replay", scratch, ("invoice_lines",))
        assert [row.country for row in jobs.replay_customer_history(spark, scratch).collect()] == [country]
        assert job_dir(spark, "customer-replay", scratch, ("invoice_lines",)) == place
