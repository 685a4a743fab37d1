from pyspark.sql import functions as F

from quipu.plans import accidents, seismic
from quipu.streaming import jobs
from quipu.streaming.core import run_to_end


def _waves(spark, source, landing, waves=3):
    dealt = source.withColumn("__w", F.floor(F.rand(3) * waves))
    for w in range(waves):
        dealt.where(F.col("__w") == w).drop("__w").repartition(2).write.parquet(f"{landing}/wave-{w}")
        yield w


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_cleaned_events_arrive_exactly_once(spark, odd_dir, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    raw = seismic.read_seismic_export(spark, odd_dir)
    for _ in _waves(spark, raw, landing):
        run_to_end(jobs.seismic_stream_clean(spark, landing, table, checkpoint))
    run_to_end(jobs.seismic_stream_clean(spark, landing, table, checkpoint))  # a restart with nothing new
    assert _rows(spark.read.parquet(table)) == _rows(seismic.clean_event_rows(raw))


def test_department_totals_survive_restarts(spark, odd_dir, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    raw = accidents.read_accident_reports(spark, odd_dir)
    for _ in _waves(spark, raw, landing):
        run_to_end(jobs.accidents_stream_department_totals(spark, landing, table, checkpoint))
    got = _rows(jobs.read_department_mode_totals(spark, table))
    assert got == _rows(accidents.department_mode_totals(accidents.clean_accident_rows(raw)))


def test_monthly_energy_counts_late_events(spark, odd_dir, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    raw = seismic.read_seismic_export(spark, odd_dir)
    for _ in _waves(spark, raw, landing):
        run_to_end(jobs.seismic_monthly_energy_stream(spark, landing, table, checkpoint))
    got = {m: round(v, 9) for m, v in _rows(jobs.read_monthly_energy(spark, table))}
    want = {m: round(v, 9) for m, v in _rows(seismic.monthly_energy_totals(spark, odd_dir))}
    assert got == want


def test_department_totals_from_semicolon_files(spark, tmp_path):
    # Made-up report lines in the raw export layout, arriving as two files.
    header = "FECHA;DEPARTAMENTO;MODALIDAD;CODIGO_VIA;KILOMETRO;FALLECIDOS;HERIDOS;HORA"
    waves = [["20230714;LIMA;CHOQUE;PE-1N;1;1;2;08:30", "20230715; lima ;CHOQUE;PE-1N;2;N.I.;1;9:00"],
             ["20230716;CUSCO;DESPISTE;LO-103;3;0;4;10:10", "20230714;LIMA;CHOQUE;PE-1N;1;1;2;08:30"]]
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    options = {"header": "true", "sep": ";"}
    for i, lines in enumerate(waves):
        (tmp_path / "landing").mkdir(exist_ok=True)
        (tmp_path / "landing" / f"reports-{i}.csv").write_text("\n".join([header] + lines) + "\n", encoding="utf-8")
        run_to_end(jobs.accidents_stream_department_totals(spark, landing, table, checkpoint, file_format="csv",
                                                           options=options))
    got = _rows(jobs.read_department_mode_totals(spark, table))
    assert got == [("CUSCO", "DESPISTE", 1, 0, 4), ("LIMA", "CHOQUE", 3, 2, 5)]


def test_snapshot_before_the_first_batch_is_empty(spark, tmp_path):
    totals = jobs.read_department_mode_totals(spark, str(tmp_path / "never-written"))
    assert totals.count() == 0
    assert totals.columns == ["departamento", "modalidad", "accident_count", "total_deaths", "total_injuries"]


def test_swarms_are_joined_before_the_shuffle(spark, small_dir, tmp_path):
    """Most events may be at one volcano, which is one task after the shuffle."""
    before = spark.conf.get(jobs.MERGE_EARLY)
    query = jobs.seismic_swarm_stream(spark, f"{small_dir}/seismic_events.parquet", str(tmp_path / "t"), str(tmp_path / "c"))
    run_to_end(query)
    plan = query._jsq.explainInternal(False)
    assert "MergingSessions" in plan[plan.rindex("Exchange hashpartitioning"):]
    assert spark.conf.get(jobs.MERGE_EARLY) == before
