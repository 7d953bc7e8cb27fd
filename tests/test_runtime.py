import subprocess
import sys
from types import SimpleNamespace

import pytest

from riskloom import cli, runtime
from riskloom.functions.decisions import MisclassificationCosts
from riskloom.session import SQL_DEFAULTS, apply_sql_defaults
from tests.support import physical_plan


def test_checkpoints_and_temp_paths_use_configured_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.checkpoint(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert runtime.new_temp_path(spark, "output").startswith(shared_dir)


def test_cluster_requires_shared_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "ids")) == 5
    with pytest.raises(ValueError, match="at most 4 ids"):
        runtime.collect_bounded(spark.range(5), 4, "ids")


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (11, False)])
def test_broadcasts_only_within_row_limit(spark, size, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = session.range(100).join(
        runtime.broadcast_if_small(session.range(size), max_rows=10), "id"
    )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == size


def test_map_concurrently_propagates_original_exception(spark):
    assert runtime.map_concurrently(spark, lambda n: 6 // n, [1, 2, 3]) == [6, 3, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(
            spark, lambda n: spark.range(6 // n).count(), [1, 0, 2, 3, 6], threads=1
        )


def test_sql_defaults_do_not_override_user_config(spark):
    session, (user_key, *other_keys) = spark.newSession(), SQL_DEFAULTS
    session.conf.set(user_key, "12345")
    apply_sql_defaults(session)
    assert [session.conf.get(key) for key in SQL_DEFAULTS] == [
        "12345",
        *(SQL_DEFAULTS[key] for key in other_keys),
    ]


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.find_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "data_dir" in capsys.readouterr().out


def test_broadcast_object_unpickles_without_package_installed(spark, tmp_path):
    broadcast = runtime.broadcast_object(spark, MisclassificationCosts(fn=3, fp=2))
    script = f"import pickle; print(pickle.load(open({broadcast._path!r}, 'rb')).fn)"
    assert (
        subprocess.check_output(
            [sys.executable, "-I", "-c", script], cwd=tmp_path, text=True
        )
        == "3\n"
    )
