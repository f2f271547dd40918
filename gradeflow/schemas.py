"""Table schemas, keys and data types.

Column names are in Portuguese to match the school's source systems. Grades and
weights are decimals, so scores do not depend on the engine or on row order.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampType()
POSITION = IntegerType()
GRADE = DecimalType(9, 4)
WEIGHT = DecimalType(9, 6)
SCORE = DecimalType(18, 2)

STUDENT_KEY = ("id_aluno",)
SECTION_KEY = ("id_aluno", "id_turma_disc")
ASSESSMENT_KEY = ("id_aluno", "id_turma_disc", "prova")
COURSE_KEY = ("id_aluno", "cod_disc", "disciplina")

# Student id assigned to inputs that do not have one.
DEFAULT_STUDENT = 0

# The registrar's ``situacao`` status values for a completed enrolment.
PASSED = "Aprovado"
FAILED = "Reprovado"
FAILED_FOR_ABSENCE = "Reprovado por Falta"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SECTIONS = build_schema(
    id_aluno=ID,
    id_turma_disc=ID,
    cod_disc=TEXT,
    disciplina=TEXT,
    cod_turma=TEXT,
    situacao=TEXT,
)

ASSESSMENTS = build_schema(
    id_aluno=ID,
    id_turma_disc=ID,
    cod_prova=ID,
    disciplina=TEXT,
    prova=TEXT,
    etapa=TEXT,
    valor_maximo=GRADE,
    nota_obtida=GRADE,
    data_prova=TEXT,
)

WEIGHT_COLUMNS = tuple(
    f"peso_{kind}{number}" for kind in "pt" for number in range(1, 5)
)
WEIGHTS = build_schema(cod_disc=TEXT, **dict.fromkeys(WEIGHT_COLUMNS, WEIGHT))

ALERTS = build_schema(
    id_alerta=ID,
    id_aluno=ID,
    id_turma_disc=ID,
    cod_prova=ID,
    nota_nova=GRADE,
    data_alerta=TIME,
)

STORED_TABLES = {
    "materias": SECTIONS,
    "avaliacoes": ASSESSMENTS,
    "pesos": WEIGHTS,
    "historico_alertas": ALERTS,
}

FEED_PAYLOADS = build_schema(payload_id=ID, id_aluno=ID, fetched_at=TIME, body=TEXT)

FEED_ARRIVALS = StructType([StructField("arrival_no", ID), *FEED_PAYLOADS])

FEED_ITEMS = build_schema(
    load_id=ID,
    pos=POSITION,
    id_aluno=ID,
    fetched_at=TIME,
    idturmadisc=ID,
    coddisc=TEXT,
    disciplina=TEXT,
    codturma=TEXT,
    situacao=TEXT,
    codprova=ID,
    prova=TEXT,
    etapa=TEXT,
    valor=TEXT,
    nota=TEXT,
    dtprova=TEXT,
)

OVERRIDE_LINES = build_schema(
    line_no=ID,
    id_aluno=ID,
    id_turma_disc=ID,
    cod_prova=ID,
    disciplina=TEXT,
    prova=TEXT,
    etapa=TEXT,
    valor_maximo=TEXT,
    nota_obtida=TEXT,
    data_prova=TEXT,
)

WEIGHT_LINES = build_schema(
    line_no=ID, cod_disc=TEXT, **dict.fromkeys(WEIGHT_COLUMNS, TEXT)
)

INPUT_TABLES = {
    "feed_payloads": FEED_PAYLOADS,
    "feed_arrivals": FEED_ARRIVALS,
    "feed_items": FEED_ITEMS,
    "notas_manuais": OVERRIDE_LINES,
    "pesos_csv": WEIGHT_LINES,
}
