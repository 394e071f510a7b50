import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from acctstrata.sources.ingest import ingest_extracts
from acctstrata.jobs import incremental_extract_ingest, incremental_reports
from acctstrata.operators.counted import count_amounts, count_strata
from acctstrata.plans.pack import counted_reports
from acctstrata.plans.values import report_values
from acctstrata.streaming import batches
from acctstrata.streaming.batches import finished_batches, store_batch, stored_accounts, stored_counts
from acctstrata.streaming.incremental import start_incremental_ingest
from compare import rows_match


def _split(src, out_dir, parts):
    """Write a landed table as several files that arrive one batch at a time."""
    table = pq.read_table(src)
    os.makedirs(out_dir, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    chunks = [table.slice(i * step, step) for i in range(parts)]
    return chunks


def test_incremental_ingest_survives_restarts_and_replays(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    std_dir, alt_dir = os.path.join(scratch, "std"), os.path.join(scratch, "alt")
    std_chunks = _split(f"{folder}/od_extract.parquet", std_dir, 3)
    alt_chunks = _split(f"{folder}/od_extract_alt.parquet", alt_dir, 2)
    work = os.path.join(scratch, "work")

    def land(chunks, out_dir, i):
        pq.write_table(chunks[i], os.path.join(out_dir, f"part-{i}.parquet"))

    land(std_chunks, std_dir, 0)
    land(alt_chunks, alt_dir, 0)
    for step in range(3):
        q = start_incremental_ingest(spark, [std_dir, alt_dir], work)
        q.awaitTermination()
        assert q.exception() is None
        if step < 2:
            land(std_chunks, std_dir, step + 1)
        if step == 0:
            land(alt_chunks, alt_dir, 1)
            # The same lines landed again in a new file must not reappear.
            pq.write_table(std_chunks[0], os.path.join(std_dir, "part-0-again.parquet"))
    got = sorted(map(tuple, stored_accounts(spark, work).collect()), key=repr)
    expected = sorted(map(tuple, ingest_extracts(spark, folder).collect()), key=repr)
    assert got == expected


def test_batch_boundaries_do_not_change_the_table(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    std_dir, alt_dir = os.path.join(scratch, "std"), os.path.join(scratch, "alt")
    for src, out_dir, parts in ((f"{folder}/od_extract.parquet", std_dir, 4),
                                (f"{folder}/od_extract_alt.parquet", alt_dir, 2)):
        for i, chunk in enumerate(_split(src, out_dir, parts)):
            pq.write_table(chunk, os.path.join(out_dir, f"part-{i}.parquet"))
    work = os.path.join(scratch, "work")
    q = start_incremental_ingest(spark, [std_dir, alt_dir], work, max_files_per_trigger=1)
    q.awaitTermination()
    assert q.exception() is None
    assert len(q.recentProgress) >= 4
    got = sorted(map(tuple, stored_accounts(spark, work).collect()), key=repr)
    expected = sorted(map(tuple, ingest_extracts(spark, folder).collect()), key=repr)
    assert got == expected


def test_calls_with_one_work_folder_carry_on(spark, data_dir, scratch):
    folder, landing, work = f"{data_dir}/sf0.001", os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    std = _split(f"{folder}/od_extract.parquet", os.path.join(landing, "od_extract.parquet"), 2)
    alt = _split(f"{folder}/od_extract_alt.parquet", os.path.join(landing, "od_extract_alt.parquet"), 1)
    pq.write_table(std[0], os.path.join(landing, "od_extract.parquet", "a.parquet"))
    pq.write_table(alt[0], os.path.join(landing, "od_extract_alt.parquet", "a.parquet"))
    first = incremental_extract_ingest(spark, landing, work).count()
    # The second delivery repeats the first one's lines beside its new ones.
    pq.write_table(pa.concat_tables(std), os.path.join(landing, "od_extract.parquet", "b.parquet"))
    got = sorted(map(tuple, incremental_extract_ingest(spark, landing, work).collect()), key=repr)
    assert first < len(got)
    assert got == sorted(map(tuple, ingest_extracts(spark, folder).collect()), key=repr)


def test_a_batch_that_stopped_half_way_is_stored_again_in_whole(spark, data_dir, scratch, monkeypatch):
    lines, work = ingest_extracts(spark, f"{data_dir}/sf0.001"), os.path.join(scratch, "work")
    store_batch(lines.where("line_no % 3 = 0"), 0, work)
    for stopped_at in ("count_strata", "line_blocks"):
        with monkeypatch.context() as broken:
            broken.setattr(batches, stopped_at, lambda accounts: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                store_batch(lines.unionByName(lines), 1, work)
    store_batch(lines.unionByName(lines), 1, work)
    store_batch(lines, 1, work)
    store_batch(lines, 2, work)
    assert len(finished_batches(spark, work)) == 3
    assert sorted(map(tuple, stored_accounts(spark, work).collect()), key=repr) == sorted(map(tuple, lines.collect()), key=repr)


def figures(rows):
    means = [i for i, r in enumerate(rows) if r["measure"].startswith("avg_")]
    return [tuple(rows[i]) for i in means], [tuple(r) for i, r in enumerate(rows) if not r["measure"].startswith("avg_")]


def test_counts_of_batches_give_the_reports_of_all_lines(spark, data_dir, scratch, monkeypatch):
    """With merged counts in between, lines that come again, and an empty batch."""
    monkeypatch.setattr(batches, "MERGE_EVERY", 3)
    lines, work = ingest_extracts(spark, f"{data_dir}/odd").cache(), os.path.join(scratch, "work")
    for number in range(5):
        store_batch(lines.where(f"line_no % 4 in ({number}, {number - 1})"), number, work)
    assert [b.merged for b in finished_batches(spark, work)] == [False, False, False, True, False]
    got = figures(report_values(counted_reports(*stored_counts(spark, work))).collect())
    expected = figures(report_values(counted_reports(count_strata(lines), count_amounts(lines))).collect())
    assert rows_match(got[0], expected[0], {7}) == rows_match(got[1], expected[1]) == (True, "")


def test_reports_follow_new_lines(spark, data_dir, scratch):
    landing, work = os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    for table in ("od_extract", "od_extract_alt"):
        chunks = _split(f"{data_dir}/sf0.001/{table}.parquet", os.path.join(landing, f"{table}.parquet"), 2)
        pq.write_table(chunks[0], os.path.join(landing, f"{table}.parquet", "a.parquet"))
    before = incremental_reports(spark, landing, work).where("report = 'nsf_pay_personal' and is_total and measure = 'accounts'")
    count = before.agg({"value": "sum"}).first()[0]
    pq.write_table(_split(f"{data_dir}/sf0.001/od_extract.parquet", landing, 2)[1], os.path.join(landing, "od_extract.parquet", "b.parquet"))
    after = incremental_reports(spark, landing, work).where("report = 'nsf_pay_personal' and is_total and measure = 'accounts'")
    assert after.agg({"value": "sum"}).first()[0] > count == before.agg({"value": "sum"}).first()[0]
