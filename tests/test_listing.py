"""Landing folders of many small files are looked through without a step for each file."""

from plantpulse.session import few_listing_tasks


def test_listing_has_few_tasks_only_inside_the_context(spark):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    with few_listing_tasks(spark):
        assert int(spark.conf.get(name)) <= 2 * max(spark.sparkContext.defaultParallelism, 2)
    assert spark.conf.get(name) == before
