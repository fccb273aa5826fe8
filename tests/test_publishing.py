"""The publication gate, and the catalog as another session sees it."""

from pyspark.sql import functions as F

from tripweave import jobs
from tripweave.config import BUSINESS_KEY
from tripweave.plans import catalog
from tripweave.plans.gate import SilverShelf
from tripweave.plans.published import published_run, scratch_run


def test_readers_keep_the_last_sound_run(spark, sf_small):
    run = published_run(spark, sf_small)
    shelf = SilverShelf(spark, scratch_run(spark, sf_small, "gate-test").silver_root)
    curated, quarantine = run.curated().select(*BUSINESS_KEY), run.quarantine()
    failed = quarantine.count()
    offer = lambda c, q: shelf.publish_if_sound(shelf.write_candidate(c, q), run.unified(), run.rules())
    assert offer(curated, quarantine.limit(0)) == ({"key_unique": 0, "rules_hold": 0, "none_lost": failed}, False)
    assert shelf.published() is None
    assert offer(curated, quarantine) == ({"key_unique": 0, "rules_hold": 0, "none_lost": 0}, True)
    seen = shelf.published()
    assert offer(run.deduplicated(), quarantine) == ({"key_unique": failed, "rules_hold": failed, "none_lost": 0}, False)
    assert offer(curated.union(curated.limit(3)), quarantine)[0]["key_unique"] == 3
    assert shelf.published() == seen
    assert shelf.tables(seen)[0].count() == curated.count()


def test_another_session_reads_tables_and_view_by_name(spark, sf_small):
    run = scratch_run(spark, sf_small, "catalog-test")
    run.write_silver()
    for _ in range(2):  # a rerun replaces all objects
        objects = catalog.publish(run)
    other = spark.newSession()
    view = lambda: other.table("silver.yellow_taxi_trips").count()
    trips = run.curated().where("taxi_type = 'yellow'").count()
    assert view() == trips and other.table("bronze.green_taxi_trips").count() == run.bronze(run.spec("green")).count()
    assert {r["namespace"] for r in other.sql("SHOW SCHEMAS").collect()} >= {"bronze", "silver", "gold"}
    # A later job adds trips: the view shows them, in the session that has read it before too.
    more = run.curated().where("taxi_type = 'yellow'").limit(2)
    more.withColumn("VendorID", F.lit(99)).write.mode("append").partitionBy("pickup_year", "pickup_month").parquet(run.silver_path("taxi_trips"))
    assert view() == trips + 2
    listed = catalog.data_dictionary(other, objects).where("object_name = 'yellow_taxi_trips' AND schema_name = 'silver'").collect()
    assert {r["object_type"] for r in listed} == {"view"} and {r["row_count"] for r in listed} == {trips + 2}


def test_a_run_elsewhere_leaves_the_session_view_alone(spark, sf_small):
    want = jobs.yellow_trips_view(spark, sf_small).inputFiles()
    jobs.run_all_stages(spark, sf_small)
    assert spark.table("yellow_taxi_trips").inputFiles() == want
