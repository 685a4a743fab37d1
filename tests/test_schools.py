import os

from quipu.plans import schools
from tests.conftest import write_tables


def school(code, name="I.E. SOL", level="1.Inicial", gestion="1.Pública - Sector Educación", dpto="LIMA",
           prov="LIMA", dist="ATE", area="2.Rural", men=1, women=1, tenured=1, contracted=1, total=2):
    return (code, name, level, gestion, dpto, prov, dist, area, men, women, tenured, contracted, total,
            0, 0, 0, 0, 0, 0)


def test_split_keeps_one_institution_and_every_staff_row(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", {"school_census": [
        school(1, name="I.E. SOL", total=2), school(1, name=" i.e. sol ", total=5), school(2)]})
    institutions = schools.normalize_schools(spark, folder).collect()
    assert sorted(r["cod_mod"] for r in institutions) == [1, 2]
    one = [r for r in institutions if r["cod_mod"] == 1][0]
    assert one["nombre_colegio"] in ("I.E. SOL", " i.e. sol ")
    assert schools.school_staff_table(spark, folder).count() == 3


def test_rural_public_matching_is_exact(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", {"school_census": [
        school(1), school(2, area="2.RURAL"), school(3, gestion="1.Publica"),
        school(4, gestion="1.Pública - Sector Educación"), school(5, area=None), school(6, gestion="2.Privada")]})
    assert [r["cod_mod"] for r in schools.rural_public_schools(spark, folder).collect()] == [1]


def test_gender_balance_bounds(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "t", {"school_census": [
        school(1, women=7, total=10), school(2, women=3, total=10), school(3, women=8, total=10),
        school(4, women=0, total=0), school(5, women=None, total=4)]})
    got = {r["cod_mod"]: r["categoria_genero"] for r in schools.gender_balance_by_school(spark, folder).collect()}
    assert got == {1: "Mixto Equilibrado", 2: "Mixto Equilibrado", 3: "Mayoría Femenina", 5: "Mixto Equilibrado"}


def test_top_k_queries_take_the_right_rows(spark, tmp_path):
    rows = [school(i, dpto="LIMA" if i % 2 else "CUSCO", prov=None if i == 3 else f"P{i % 4}",
                   total=(i % 7) or None) for i in range(1, 40)]
    folder = write_tables(spark, tmp_path / "t", {"school_census": rows})
    largest = [r["total_docentes"] for r in schools.largest_schools_in_department(spark, folder).collect()]
    lima = sorted((t for (c, *_rest) in rows for t in [_rest[11]] if c % 2 and t is not None), reverse=True)
    assert largest == lima[:10]
    small = [(r["provincia"], r["total_docentes"]) for r in schools.smallest_preschools(spark, folder).collect()]
    expected = sorted(((r[5], r[12]) for r in rows if r[12] in (1, 2)),
                      key=lambda p: (p[0] is not None, p[0] or "", p[1]))[:10]
    assert small == expected
    majority = schools.contract_majority_schools(spark, folder).collect()
    assert len(majority) == 0


def test_split_is_complete_and_disjoint(spark, odd_dir):
    split = schools.school_train_test_split(spark, odd_dir)
    table = schools.school_training_table(spark, odd_dir)
    assert split.count() == table.count()
    assert sorted(tuple(r) for r in split.drop("split").collect()) == sorted(tuple(r) for r in table.collect())
    train = split.where("split = 'train'").count()
    n = split.count()
    assert abs(train - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 2


def test_census_csv_in_two_encodings(spark, tmp_path):
    # Made-up census rows; the same text written once as UTF-8 and once as Latin-1.
    header = ",".join(f.name for f in schools.CENSUS_SCHEMA.fields)
    body = "7,I.E. AÑOS PÚBLICA,1.Inicial,1.Pública,LIMA,LIMA,ATE,2.Rural," + ",".join(["1"] * 11)
    os.makedirs(tmp_path / "csv")
    for name, encoding in (("a.csv", "utf-8"), ("b.csv", "latin-1")):
        with open(tmp_path / "csv" / name, "w", encoding=encoding) as handle:
            handle.write(header + "\n" + body + "\n")
    rows = schools.read_census_csv(spark, str(tmp_path / "csv")).collect()
    assert [r["cen_edu"] for r in rows] == ["I.E. AÑOS PÚBLICA"] * 2
    assert [r["gestion"] for r in rows] == ["1.Pública"] * 2


def test_institutions_in_file_order(spark, tmp_path):
    rows = [school(1, name="I.E. SOL"), school(2), school(1, name=" i.e. sol "), school(3), school(3, name="A")]
    folder = write_tables(spark, tmp_path / "t", {"school_census": rows})
    census = schools.read_census(spark, folder)
    first = {r["cod_mod"]: r["nombre_colegio"] for r in schools.institution_rows(census, file_order=True).collect()}
    assert first == {1: "I.E. SOL", 2: "I.E. SOL", 3: "I.E. SOL"}
    smallest = {r["cod_mod"]: r["nombre_colegio"] for r in schools.institution_rows(census).collect()}
    assert smallest == {1: " i.e. sol ", 2: "I.E. SOL", 3: "A"}
