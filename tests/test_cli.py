"""The command-line jobs run end to end and are repeatable."""

from data_folder import data_root
from paylens import cli
from paylens.sources.snapshots import SnapshotTable


def test_payer_dashboard_command_twice_gives_same_snapshots(spark, scratch_dir):
    args = ["payer-dashboard", "--data", str(data_root() / "sf0.001"), "--out", scratch_dir, "--as-of", "2025-08-31"]
    assert cli.main(args) == 0
    first = sorted(map(tuple, SnapshotTable(spark, f"{scratch_dir}/info_about_payers").read().collect()))
    cohort = SnapshotTable(spark, f"{scratch_dir}/top_payers").read().count()
    assert cli.main(args) == 0
    second = sorted(map(tuple, SnapshotTable(spark, f"{scratch_dir}/info_about_payers").read().collect()))
    assert first == second and len(first) > 0
    assert SnapshotTable(spark, f"{scratch_dir}/top_payers").read().count() == cohort


def test_merchant_research_command(spark, scratch_dir):
    args = ["merchant-research", "--data", str(data_root() / "sf0.001"), "--out", scratch_dir]
    assert cli.main(args) == 0
