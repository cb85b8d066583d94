"""End-to-end CLI tests, from crawl plans and saved pages to exported recommendations."""

from datetime import date, datetime

from faresift.cli import main
from tests.support.made_up import write_tables
from tests.support.plain_pages import get_earliest_usable_pages, select_captured_offers


def test_commands_run_end_to_end_on_shared_lake(spark, awkward_dir, tmp_path, capsys):
    def run_cli(name, *options, **tables):
        input_args = [
            f"--{flag.replace('_', '-')}={awkward_dir}/{table}.parquet"
            for flag, table in tables.items()
        ]
        main(
            [
                name,
                *options,
                *input_args,
                f"--lake={tmp_path}/lake",
                f"--output={tmp_path}/{name}",
            ]
        )
        return capsys.readouterr().out

    page_tables = {"pages": "search_pages", "selectors": "page_selectors"}
    n_records = sum(
        len(select_captured_offers(page))
        for page in get_earliest_usable_pages(awkward_dir).values()
    )

    n_pending = int(
        run_cli("plan", plans="crawl_plans", city_codes="city_codes").split()[0]
    )
    assert "exported to" in run_cli("run", "--size=3", **page_tables)
    [export_path] = tmp_path.glob("run/analysis/*.csv")
    assert export_path.read_text(encoding="utf-8-sig").startswith("航班日期,出发城市")
    assert run_cli("capture", **page_tables).startswith("0 files were written")
    assert "skipped" in run_cli("fulfil", plans="crawl_plans", **page_tables)
    assert (
        int(run_cli("plan", plans="crawl_plans", city_codes="city_codes").split()[0])
        < n_pending
    )
    assert "上海中转" in run_cli("analyze", "--strict", "--hours", "0", "24")
    assert "loaded" in run_cli("audit")
    assert "found" in run_cli("cover", plans="crawl_plans")
    assert run_cli("compact") == f"{n_records} records were stored\n"
    assert run_cli("ingest") == f"the merged table has {n_records} records\n"


def test_cheapest_first_capture_and_analysis_report_counts(spark, tmp_path, capsys):
    def make_page(page_id, *trips):
        items_html = "".join(
            "<li><b>{}</b><i>{}</i><u>{}</u></li>".format(*trip) for trip in trips
        )
        search = {
            "origin": "a",
            "destination": f"b{page_id}",
            "flight_date": date(2026, 4, 1),
        }
        fetch_metadata = {"page_id": page_id, "fetched_at": datetime(2026, 3, 20)}
        return search | fetch_metadata | {"html": f"<ul>{items_html}</ul>"}

    tags = {
        "list": "ul",
        "item": "li",
        "depart_time": "b",
        "price": "i",
        "transfer": "u",
    }
    write_tables(
        tmp_path,
        search_pages=[
            make_page(
                1,
                ("09:00", 900, "转上海"),
                ("16:00", 300, "转上海"),
                ("17:00", 100, ""),
            ),
            make_page(2, ("08:00", 500, "转乙城")),
            make_page(3),
        ],
        page_selectors=[
            dict(field_name=name, try_order=1, selector=tags[name]) for name in tags
        ],
    )
    dir_args = [f"--lake={tmp_path}/lake", f"--output={tmp_path}/out"]
    input_args = [f"--pages={tmp_path}/search_pages.parquet"]
    input_args += [f"--selectors={tmp_path}/page_selectors.parquet"]
    main(["capture", "--cheapest-first", "--per-search=1", *input_args, *dir_args])
    assert capsys.readouterr().out == (
        "3 files were written: 1 with hub matches, 1 fallbacks and 1 empty; "
        "2 of 4 offers were kept\n"
    )
    main(["analyze", *dir_args])
    stdout = capsys.readouterr().out.replace(" ", "")
    for row in (
        "all|NULL|2|1|2|2",
        "flight_type|上海中转|1|1|1|1",
        "transit_city|乙城|1|0|1|1",
    ):
        assert f"|{row}|" in stdout


def test_minimal_json_plan_uses_defaults(spark, tmp_path, capsys):
    (tmp_path / "plans.json").write_text(
        '[{"plan_id": 1, "origins": ["a"], "destinations": ["b"]}]'
    )
    (tmp_path / "codes.json").write_text("[]")
    input_args = [
        f"--plans={tmp_path}/plans.json",
        f"--city-codes={tmp_path}/codes.json",
    ]
    main(["plan", *input_args, f"--lake={tmp_path}/lake", f"--output={tmp_path}/out"])
    assert capsys.readouterr().out == "120 searches are pending\n"
