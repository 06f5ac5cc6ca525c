"""Session helpers: shared working folder and shuffle sizing."""

from shopfloor.session import cluster_conf, scratch_path, work_dir


def test_work_dir_is_the_configured_checkpoint_folder(spark):
    folder = work_dir(spark)
    assert folder and folder == (spark.conf.get("spark.checkpoint.dir", None)
                                 or spark.sparkContext.getCheckpointDir()).rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(folder)


def test_cluster_conf_sizes_partitions_from_input():
    conf = cluster_conf(100 * 2**40, cores=4000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    small = cluster_conf(2**20, cores=16)
    assert int(small["spark.sql.shuffle.partitions"]) == 32
