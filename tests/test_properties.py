"""Property-based tests for scoring and report invariants."""

from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gradeflow.operators.reports import detail_report, performance_report
from gradeflow.scheme import DEFAULT_SCHEME
from tests.support import gradebook, values

GRADES = st.dictionaries(
    st.sampled_from(DEFAULT_SCHEME.labels), st.decimals(-2, 12, places=4)
)
SECTION = st.fixed_dictionaries(
    {
        "id_aluno": st.integers(1, 3),
        "cod_disc": st.sampled_from("ABC"),
        "grades": GRADES,
    }
)
SECTIONS = st.lists(SECTION, min_size=10, max_size=20)
WEIGHT_ROW = st.lists(st.decimals(0, "0.4", places=3), min_size=8, max_size=8)
WEIGHTS = st.tuples(
    st.tuples(st.just("A"), WEIGHT_ROW), st.tuples(st.just("B"), WEIGHT_ROW)
)

few_examples = settings(max_examples=4, deadline=None, database=None)


@few_examples
@given(SECTIONS, WEIGHTS)
def test_makeup_exams_never_lower_score(spark, sections, weights):
    book = gradebook(spark, sections, weights)
    book = replace(book, assessments=book.assessments.filter("nota_obtida >= 0"))
    no_makeup_book = replace(
        book, assessments=book.assessments.filter(~col("prova").startswith("SUB"))
    )
    with_makeups = values(performance_report(book))
    without_makeups = values(performance_report(no_makeup_book))
    assert all(
        row[4] >= baseline[4]
        for row, baseline in zip(with_makeups, without_makeups, strict=True)
    )


@few_examples
@given(SECTIONS, WEIGHTS)
def test_performance_and_detail_reports_agree_within_one_hundredth(
    spark, sections, weights
):
    def parse_gap_hundredths(status):
        return 0 if status == "Aprovado" else round(float(status.split()[1]) * 100)

    book = gradebook(spark, sections, weights)
    summary = values(performance_report(book))
    detail = values(detail_report(book))
    for (*_, score, status), (*_, detail_score, detail_status) in zip(
        summary, detail, strict=True
    ):
        assert score == detail_score
        assert (
            abs(parse_gap_hundredths(status) - parse_gap_hundredths(detail_status)) <= 1
        )


@few_examples
@given(SECTIONS, WEIGHTS)
def test_report_ignores_other_students_duplicates_and_partitioning(
    spark, sections, weights
):
    student_book = gradebook(
        spark, [section for section in sections if section["id_aluno"] == 1], weights
    )
    full_book = gradebook(spark, sections, weights)
    duplicated_df = full_book.assessments.union(full_book.assessments).repartition(5)
    report = values(performance_report(replace(full_book, assessments=duplicated_df)))
    assert [row for row in report if row[0] == 1] == values(
        performance_report(student_book)
    )
