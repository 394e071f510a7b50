import datetime as dt
import os

from acctstrata import jobs
from acctstrata.plans.pack import latest_run, run_report_pack
from compare import rows_match


def test_report_pack_writes_every_output_and_matches_the_jobs(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    out = os.path.join(scratch, "pack")
    names = {"nsf_pay_personal", "account_type_deposit_profile", "reg_e_year_flag_counts", "portfolio_kpis",
             "report_display_text", "run_manifest", "delivery_validation", "nsf_concentration"}
    paths = run_report_pack(spark, folder, out, as_of=dt.date(2026, 2, 3), names=names)
    assert set(paths) == names | {"accounts", "contents"}
    for name in ("nsf_pay_personal", "account_type_deposit_profile", "reg_e_year_flag_counts",
                 "portfolio_kpis", "nsf_concentration"):
        written = spark.read.parquet(paths[name])
        direct = getattr(jobs, name)(spark, folder)
        ok, why = rows_match([tuple(r) for r in written.select(*direct.columns).collect()],
                             [tuple(r) for r in direct.collect()])
        assert ok, (name, why)
    text = spark.read.option("header", True).csv(paths["report_display_text"])
    assert text.count() == jobs.report_display_text(spark, folder).count()
    # A later run has a folder of its own and becomes the latest; the earlier one stays readable.
    later = run_report_pack(spark, folder, out, as_of=dt.date(2026, 2, 3), names={"nsf_pay_personal"})
    assert latest_run(spark, out) == os.path.dirname(later["accounts"]) != os.path.dirname(paths["accounts"])
    assert spark.read.parquet(paths["nsf_pay_personal"]).count() == spark.read.parquet(later["nsf_pay_personal"]).count()
    assert {r["output"] for r in spark.read.parquet(later["contents"]).collect()} == {"accounts", "nsf_pay_personal"}


def test_command_line_ingest_reports_failing_deliveries(spark, data_dir, scratch, capsys):
    from acctstrata.__main__ import main

    folder = f"{data_dir}/sf0.001"
    code = main(["ingest", "--landing", folder, "--out", os.path.join(scratch, "cli")])
    failing = [r for r in jobs.delivery_validation(spark, folder).collect() if not r["passes"]]
    assert code == (1 if failing else 0)
    assert os.path.isdir(os.path.join(capsys.readouterr().out.splitlines()[-1], "accounts"))


def test_command_line_writes_every_report_from_csv_files_with_chosen_codes(spark, scratch, capsys):
    from acctstrata.__main__ import main

    os.makedirs(os.path.join(scratch, "in"))
    with open(os.path.join(scratch, "in", "4821_od.csv"), "w", encoding="utf-8") as f:  # made up for the test
        f.write("AcctNo,AccountStatus,Business,Items,Items Paid\n1,Open,Personal,4,1\n2,Open,Business,0,0\n")
    code = main(["pack", "--csv", os.path.join(scratch, "in"), "--out", os.path.join(scratch, "out"), "--format", "csv",
                 "--open", "O,Open", "--personal", "Personal", "--business", "Business", "--only", "code_domains,nsf_pay_personal"])
    paths = dict(line.split("\t") for line in capsys.readouterr().out.splitlines() if "\t" in line)
    assert code == 0 and set(paths) == {"accounts", "contents", "code_domains", "delivery_validation", "nsf_pay_personal"}
    total = spark.read.option("header", True).csv(paths["nsf_pay_personal"]).where("is_total = 'true'").first()
    assert (total["client_id"], total["items"], total["pay_rate_pct"]) == ("4821", "4", "25.0")
