"""Loading raw CSV exports: files of several encodings and layouts, and tables that a later load replaces."""

import pytest
from quipu.sources.csv import read_csv_any_encoding
from quipu.sources.tables import RAW_SCHEMAS, RAW_SEPARATORS


def write_file(folder, name, text, encoding="utf-8"):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode(encoding))


def test_each_file_has_its_own_encoding_and_header(spark, tmp_path):
    write_file(tmp_path / "in", "a 1.csv", "año,nombre\n7,N.Â° 5 Ã©\n8,plain\n", "latin-1")  # looks like UTF-8 in one value
    write_file(tmp_path / "in", "b#2.csv", '﻿ nombre ,"extra, one",año\r\n"PEÑA ""E"", 1",x,9\r\n')
    write_file(tmp_path / "in" / "sub", "c%.csv", "nombre,año\n Niño ,\n", "latin-1")
    write_file(tmp_path / "in", "d.csv", "año,nombre\n")
    got = read_csv_any_encoding(spark, str(tmp_path / "in"), schema := spark.createDataFrame([], "nombre string, `año` int").schema)
    assert sorted(tuple(r) for r in got.collect()) == [
        (" Niño ", None), ("N.Â° 5 Ã©", 7), ('PEÑA "E", 1', 9), ("plain", 8)]
    write_file(tmp_path / "in", "e.csv", "nombre\nx\n")
    with pytest.raises(ValueError, match="e.csv: año"):
        read_csv_any_encoding(spark, str(tmp_path / "in"), schema)


def test_files_are_parsed_once_however_often_their_rows_are_used(spark, tmp_path):
    write_file(tmp_path / "in", "a.csv", "año,nombre\n7,Ñuño\n\u00a08,b\n")
    rows = read_csv_any_encoding(spark, str(tmp_path / "in"), spark.createDataFrame([], "nombre string, `año` int").schema)
    used = rows.where("`año` > 5 or nombre = 'b'")
    assert sorted(tuple(r) for r in used.collect()) == [("b", None), ("Ñuño", 7)]
    assert used.inputFiles() and not [f for f in used.inputFiles() if f.endswith(".csv")]


def exports(folder, reports, people):
    """One row in each table, but for the accident reports; ``people`` are the teachers of the school."""
    values = {"seismic_events": ["20200105", "101", "20200301", "04", "2020", "A", "P", "VT", "1.5", "2", "0.5", "SABÁN"],
              "school_census": ["5", "I.E. Ñ", "2.Primaria", "2.Privada", "D", "P", "D", "2.Rural", *[str(people)] * 11],
              "power_billing": ["202001", "", "20200301", " AB ", "LUZ ", "PRIVADAS", "4", "BT5", "Comercial", "S", "2", "1.5"],
              "road_accidents": ["20200105", " Lima", "CHOQUE", "PE-1", "3", "1", "N.I.", "08:30"]}
    for name, row in values.items():
        header = [f.name for f in RAW_SCHEMAS[name].fields]
        sep, copies = RAW_SEPARATORS.get(name, ","), reports if name == "road_accidents" else 1
        write_file(folder / f"{name}.csv", "part.csv", "\n".join([sep.join(header[::-1]), *[sep.join(row[::-1])] * copies]), "latin-1")
    return str(folder)
