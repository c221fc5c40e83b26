"""Session helpers: shared scratch folders and sized settings."""

from tallyflow.session import checkpoint_root, scratch_dir, sized_conf


def test_scratch_folders_are_unique_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir()


def test_sized_conf_targets_partition_size():
    conf = sized_conf(100 * (1 << 40), 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 << 20)
    assert sized_conf(1 << 20, 16)["spark.sql.shuffle.partitions"] == "32"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
