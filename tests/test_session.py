from tripstar import session


def test_shuffle_partitions_follow_cores():
    conf = session.recommended_conf(cores=8000)
    assert conf["spark.sql.shuffle.partitions"] == "32000"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "spark.sql.shuffle.partitions" not in session.recommended_conf()


def test_command_line_lists_every_job():
    from tripstar.__main__ import job_names

    names = job_names()
    assert "revenue_by_borough_month" in names and "build_warehouse" in names
    assert "models" not in names and not any(n.startswith("_") for n in names)
