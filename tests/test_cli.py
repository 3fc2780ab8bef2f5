"""Tests for the CLI, run on the shared test SparkSession."""

from datetime import date

import pytest

from forecourt.cli import main
from forecourt.jobs import find_jobs
from forecourt.plans.sales import PUBLISHED_HEADERS
from forecourt.plans.star import Star
from forecourt.sources.store import Store
from tests.building import HEADER, page, place, write_inputs
from tests.comparing import assert_same_table, collect_sorted_rows, run_reference_sql


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {line[0] for line in lines if len(line) == 2} == find_jobs().keys()


def test_run_saves_result_as_parquet(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "months")
    main(["run", "source_file_months", awkward_dir, "--save", output_dir])
    assert_same_table(
        spark.read.parquet(output_dir),
        run_reference_sql("source_file_months", awkward_dir),
    )
    with pytest.raises(SystemExit, match="keeps no tables"):
        main(["run", "source_file_months", awkward_dir, "--output-dir", output_dir])


@pytest.mark.usefixtures("spark")
def test_landed_files_can_be_loaded_and_queried(tmp_path, capsys):
    data_dir = write_inputs(tmp_path / "data", catalog_pages=[page(1, "jan2024.csv")])
    landing_dir = tmp_path / "landing"
    sales_csv = tmp_path / "sales.csv"
    output_dir = str(tmp_path / "star")
    landing_dir.mkdir()
    (landing_dir / "jan2024.csv").write_text(
        f"{HEADER}\nHilltop,1 High St,Ashby,1,Acme,U91,,187.5"
    )
    sales_csv.write_text(",".join(PUBLISHED_HEADERS) + "\nJan 2024,2,,,,,,")
    statement = "SELECT price * sales FROM fuel_data NATURAL JOIN fuel_details"

    with pytest.raises(SystemExit, match="nothing has been loaded"):
        main(["sql", output_dir, statement])
    main(
        [
            "refresh",
            data_dir,
            str(landing_dir),
            output_dir,
            "--sales-csv",
            str(sales_csv),
        ]
    )
    assert "187.5" in capsys.readouterr().out
    main(["sql", output_dir, statement])
    assert "375.0" in capsys.readouterr().out


def test_refresh_options_support_third_party_file_formats(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data",
        catalog_pages=[page(1, "apr2023.csv")],
        gazetteer=[place("1 High St", 9.0, 9.0), place("Ashby", -33.0, 151.0)],
    )
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "star"
    landing_dir.mkdir()
    (landing_dir / "apr2023.csv").write_text(f"""{HEADER}
Hilltop,1 High St,Ashby,1,Acme,U91,03/04/2023,320
Lakeside,2 Low Rd,Ashby,1,Acme,U91,04/04/2023 7:05,180
Lakeside,2 Low Rd,Ashby,1,Acme,E85,,150
Lakeside,2 Low Rd,Ashby,1,Acme,U91,31/04/2023T10:00:00,180
""")
    (tmp_path / "sales.txt").write_text(
        ",".join(PUBLISHED_HEADERS) + "\nApr 2023,2,,,,,,"
    )
    (tmp_path / "sites.csv").write_text(
        "Site,Lat,Lng\n1 High St,2,3\n1 High St,1,4\n2 Low Rd,NA,5"
    )
    option_args = (
        "--day-first --period 2023-04 2023-04 --max-price 350 --source-headings".split()
    )
    file_args = [
        "--sales-csv",
        f"{tmp_path}/sales.txt",
        "--coordinates-csv",
        f"{tmp_path}/sites.csv",
    ]
    main(
        [
            "refresh",
            data_dir,
            str(landing_dir),
            str(output_dir),
            *option_args,
            *file_args,
        ]
    )

    facts_df = Star.read(Store(spark, str(output_dir))).joined()
    assert collect_sorted_rows(
        facts_df, "priceupdateddate", "price", "fueltype", "sales", "longitude"
    ) == [
        (date(2023, 4, 1), 150, "UNKNOWN", 0, 151),
        (date(2023, 4, 3), 320, "Regular (<95 RON) (ML)", 2, 4),
        (date(2023, 4, 4), 180, "Regular (<95 RON) (ML)", 2, 151),
    ]
    assert {
        file.read_text().split()[0] for file in output_dir.glob("clean_export/*.csv")
    } == {HEADER}
