import os

from tidewater import session


def test_work_paths_live_under_the_configured_shared_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir")
    assert session.shared_dir(spark) == base.rstrip("/")
    a, b = session.work_path(spark, "job"), session.work_path(spark, "job")
    assert a != b and a.startswith(base) and not os.path.exists(a)


def test_read_table_names_one_file(spark, small_dir):
    df = session.read_table(spark, small_dir, "courses")
    assert df.count() == 40 and "credits" in df.columns
