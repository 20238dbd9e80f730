"""Groups of linked patients.  All numbers are made up."""
from notespark.operators.phi_rules import load_phi_rules
from notespark.plans.patients import linked_patient_groups


def groups(spark, notes):
    rows = [(i, s, t) for i, (s, t) in enumerate(notes)]
    rules = load_phi_rules(spark.createDataFrame(
        [(1, "MRN", r"MRN:? ?\d+"), (2, "ID", r"#[\d-]+"), (3, "PHONE", r"tel \d+"), (4, "MRN", r"no number")],
        "rule_id int, label string, pattern string"))
    found = linked_patient_groups(spark.createDataFrame(rows, "doc_id bigint, subject_id bigint, text string"), rules, ["MRN", "ID"])
    return {tuple(r) for r in found.collect()}


def test_chains_and_stars(spark):
    chain = [(i, f"MRN: 0{i} and MRN 0{i + 1}") for i in range(10, 30)]
    star = [(100 + i, "#12-3") for i in range(5)] + [(102, "#123 again"), (102, "#1-23"), (104, "MRN 5"), (200, "MRN:5")]
    expected = {(i, 10, 20, 1 if i in (10, 29) else 2) for i in range(10, 30)}
    expected |= {(100 + i, 100, 6, 2 if i == 4 else 1) for i in range(5)} | {(200, 100, 6, 1)}
    assert groups(spark, chain + star) == expected


def test_only_equal_numbers_of_a_person_link(spark):
    assert groups(spark, [(1, "MRN 7"), (2, "#7"), (3, "MRN 07"), (4, "tel 9"), (5, "tel 9"), (6, "no number"), (7, "no number"),
                          (8, None), (9, ""), (1, "MRN: 7")]) == set()


def test_a_common_number_joins_all_its_patients(spark):
    rows = [(i % 700, "MRN 1") for i in range(1400)]
    assert groups(spark, rows) == {(i, 0, 700, 1) for i in range(700)}
