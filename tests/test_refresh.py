"""The stored user state is brought up to date from new log files without folding the old ones again."""

from pyspark.sql import functions as F

from berth.plans import state_jobs
from berth.schemas import STATE_COLUMNS
from berth.sources import SnapshotStore, Tables, job_folder


def sorted_rows(df):
    return sorted((tuple(row) for row in df.select(*STATE_COLUMNS).collect()), key=str)


def test_new_files_are_added_to_the_old_snapshot(spark, sf0001, tmp_path):
    root = str(tmp_path)
    writes = Tables(spark, sf0001).user_writes
    part = F.pmod(F.xxhash64("seq"), F.lit(3))
    store = SnapshotStore(spark, job_folder(spark, "user_state_refresh", state_jobs.data_slug(root)))
    bases = []
    for i in range(3):
        writes.filter(part == i).write.mode("append").parquet(f"{root}/user_writes.parquet")
        got = state_jobs.refresh_user_state(spark, root)
        assert sorted_rows(got) == sorted_rows(state_jobs.current_state(spark, root))
        bases.append(store.latest("base:"))
    assert bases[0] == bases[1] == bases[2]
    version = store.latest()
    state_jobs.refresh_user_state(spark, root)
    assert store.latest() == version


def test_changed_file_makes_a_new_snapshot(spark, sf0001, tmp_path):
    root = str(tmp_path)
    writes = Tables(spark, sf0001).user_writes
    for rows in (writes, writes.filter("seq % 2 = 0")):
        rows.write.mode("overwrite").parquet(f"{root}/user_writes.parquet")
        got = state_jobs.refresh_user_state(spark, root)
        assert sorted_rows(got) == sorted_rows(state_jobs.current_state(spark, root))
