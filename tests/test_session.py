"""Working folders come from the session's shared checkpoint folder."""

from shoplens.session import fresh_dir, shared_root


def test_fresh_dirs_live_below_the_shared_root(spark):
    root = shared_root(spark)
    a, b = fresh_dir(spark, "t"), fresh_dir(spark, "t")
    assert a.startswith(root + "/t-") and b.startswith(root + "/t-") and a != b
