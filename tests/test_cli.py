import pytest

from tallyhouse.cli import all_jobs, main
from tallyhouse.plans.returns.registry import load_model
from tests.tables import HEADER, event, write_file, write_tables


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_jobs().keys()
    assert {"medallion_run", "stream_user_sessions"} < descriptions.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_run_accepts_parameters_and_writes_result(sample_dir, warehouse):
    main(
        [
            "run",
            "top_users_by_net_spend",
            sample_dir,
            "--set",
            "k=3",
            "--output",
            warehouse.root,
        ]
    )
    assert warehouse.read("results/top_users_by_net_spend").count() == 3


def test_run_fails_fast_on_unknown_parameter(capsys):
    with pytest.raises(SystemExit):
        main(["run", "top_users_by_net_spend", "nowhere", "--set", "limit=3"])
    assert "it takes: k" in capsys.readouterr().err


def test_csv_command_loads_directory_into_gold(tmp_path, warehouse):
    sales = [f"e{n},ann,purchase,pan,2,2025-01-10 12:00:00" for n in range(5)]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "monday.csv").write_text("\r\n".join([HEADER, *sales]))
    main(["csv", str(tmp_path / "inbox"), warehouse.root])
    assert warehouse.read("gold_product_performance").collect() == [("pan", 10, 5, 2.0)]


def test_stream_processes_available_data_and_exits(tmp_path, warehouse, capsys):
    write_file(tmp_path / "landing" / "1.parquet", "raw_events", [event(1)])
    main(
        [
            "stream",
            str(tmp_path / "landing"),
            warehouse.root,
            str(tmp_path / "progress"),
        ]
    )
    assert "ann" in capsys.readouterr().out


def test_scheduled_load_rollback_and_maintenance_end_to_end(tmp_path, warehouse):
    events = [*map(event, range(5)), event(5, source_file="wrong.csv")]
    data_dir = write_tables(tmp_path / "data", raw_events=events)
    main(
        [
            "scheduled",
            data_dir,
            warehouse.root,
            "--as-of",
            "2025-02-01",
            "--version",
            "3",
        ]
    )
    main(["withdraw", warehouse.root, "wrong.csv"])
    main(["upkeep", warehouse.root, "scheduled_layers"])
    assert (
        warehouse.read("scheduled_layers/silver").select("job_version").collect()
        == [("3",)] * 5
    )
    users_df = warehouse.read("scheduled_layers/gold_user_summary")
    assert users_df.select("user_id", "net_spend").collect() == [("ann", 50)]


def test_retrain_uses_given_hyperparameters(odd_dir, warehouse):
    main(
        [
            "retrain",
            odd_dir,
            warehouse.root,
            "--penalty",
            "0.25",
            "--max-iterations",
            "2",
        ]
    )
    assert load_model(warehouse.root).stages[-1].getRegParam() == 0.25
