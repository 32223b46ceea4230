"""End-to-end CLI tests, from synthetic input files to search results."""

from pathlib import Path

import pytest

from civicroster.cli import main
from civicroster.jobs import all_jobs
from civicroster.sources.database import Database
from civicroster.tables import CONTACTS
from tests.builders import utc, write_files

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def landing(tmp_path) -> str:
    contacts_csv = (
        "contact_id,place_id,emails,title\n1,P1,Bob@a.example,Finance\n2,gone,x,Clerk\n"
    )
    return write_files(
        tmp_path / "landing",
        {
            "places.csv": "place_id,display_name,pop_estimate_2022\nP1,Birch,50000\n",
            "contacts.csv": contacts_csv,
            "techstacks.csv": "tech_id,name,place_id\n1,Accela,P1\n",
            "customer_mappings.csv": "mapping_id,customer_id,external_crm_id,place_id\n1,B,007,P1",
        },
    )


@pytest.mark.parametrize("option", ["--warehouse", "--jdbc-url"])
def test_load_then_search(spark, landing, warehouse, capsys, option):
    target = (
        warehouse.folder.path
        if option == "--warehouse"
        else Database.embedded(spark).url
    )
    assert main(["load", landing, option, target]) == 0
    for command, expected_output in [
        (["search-title"], "Birch"),
        (["search-contacts", "--population-above", "49999"], "bob@a.example"),
        (["search-customer", "--customer-id", "B"], "007"),
    ]:
        capsys.readouterr()
        assert main([*command, option, target]) == 0
        assert expected_output in capsys.readouterr().out


def test_refuse_mode_fails_load_and_quarantine_mode_loads_valid_rows(
    landing, warehouse
):
    load_args = [
        "load",
        landing,
        "--warehouse",
        warehouse.folder.path,
        "--on-violation",
    ]
    assert main([*load_args, "refuse"]) == 1
    assert not warehouse.folder.exists()
    assert main([*load_args, "quarantine"]) == 0
    assert [row.contact_id for row in warehouse.read(CONTACTS).collect()] == ["1"]


def test_search_reflects_batch_and_streaming_upserts(
    landing, warehouse, feeds_with, capsys
):
    warehouse_dir = warehouse.folder.path
    main(["load", landing, "--warehouse", warehouse_dir])
    for job, title, day in [
        ("upsert_contacts", "Mayor", 1),
        ("stream_contact_upserts", "Judge", 2),
    ]:
        update = {"contact_id": "1", "place_id": "P1", "phone": "1", "title": title}
        updates_dir = feeds_with(
            contact_updates=[update | {"updated_at": utc(f"2024-05-0{day}")}]
        )
        assert main(["run", job, updates_dir, f"target={warehouse_dir}"]) == 0
        for keyword in (title, "Finance"):
            capsys.readouterr()
            main(["search-title", "--keyword", keyword, "--warehouse", warehouse_dir])
            assert ("Birch" in capsys.readouterr().out) == (keyword == title)


@pytest.mark.parametrize("command", [["load", "--delivery", "may"], ["watch"]])
def test_named_load_and_watch_are_idempotent(landing, warehouse, command):
    for _ in range(2):
        assert main([*command, landing, "--warehouse", warehouse.folder.path]) == 0
    assert warehouse.read(CONTACTS).count() == 2


def test_job_runs_on_loaded_tables(landing, warehouse, capsys):
    main(["load", landing, "--warehouse", warehouse.folder.path])
    assert main(["run", "string_agg_distinct", warehouse.folder.path]) == 0
    assert "|P1      |Accela      |" in capsys.readouterr().out


def test_run_passes_job_parameters_and_writes_output(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    main(
        [
            "run",
            "fuzzy_entity_search",
            awkward_dir,
            "text=elm",
            "limit=2",
            "--output",
            output_dir,
        ]
    )
    assert [row.edits for row in spark.read.parquet(output_dir).collect()] == [0, 0]


@pytest.mark.parametrize(
    "arguments",
    [
        "run no_such_job feeds",
        "run row_count feeds colour=red",
        "run preview_rows feeds limit=many",
        "load files --warehouse tables --mode overwrite --on-violation refuse",
        "search-title --warehouse never-loaded",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_every_job_is_listed_in_cli_and_readme(capsys):
    main(["jobs"])
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in all_jobs() if name not in listing or f"`{name}`" not in readme
    ] == []
