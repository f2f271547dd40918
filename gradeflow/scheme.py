"""A school's grading rules, defined as a configuration object passed to every report."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

# Labels of the weighted assessments, and the make-up exam that can replace each exam.
EXAMS = ("P1", "P2", "P3", "P4")
ASSIGNMENTS = ("T1", "T2", "T3", "T4")
MAKEUP_BY_EXAM = {"P1": "SUB1", "P2": "SUB1", "P3": "SUB2", "P4": "SUB2"}


@dataclass(frozen=True)
class GradingScheme:
    """Grading configuration: weighted assessments, pass mark and status messages.

    Attributes:
        components: labels of the weighted assessments. The weight of ``P1`` is the column
            ``peso_p1`` of the weights table.
        makeups: mapping from exam label to make-up label, for exams that have one. A make-up
            may cover several exams and is compared with each of them independently.
        pass_mark: the minimum rounded score required to pass.
        top_grade: the maximum of the grading scale. It does not cap scores; planning
            reports use it to determine what is still achievable.
        pass_text: the status of a passed course.
        fail_text: the status of any other course; ``{gap}`` is replaced by the point deficit.
    """

    components: tuple[str, ...] = EXAMS + ASSIGNMENTS
    makeups: Mapping[str, str] = field(default_factory=MAKEUP_BY_EXAM.copy)
    pass_mark: Decimal = Decimal("6.0")
    top_grade: Decimal = Decimal("10.0")
    pass_text: str = "Aprovado"
    fail_text: str = "Faltam {gap} pts"

    def __post_init__(self) -> None:
        object.__setattr__(self, "components", tuple(self.components))
        for name in ("pass_mark", "top_grade"):
            object.__setattr__(self, name, Decimal(str(getattr(self, name))))
        if not self.components:
            raise ValueError("a scheme needs at least one component")
        if unknown := set(self.makeups) - set(self.components):
            raise ValueError(
                f"make-ups given for labels that do not count: {sorted(unknown)}"
            )
        if not all(
            re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", label) for label in self.labels
        ):
            raise ValueError(f"labels must be usable as column names: {self.labels}")
        if len({grade_column(label) for label in self.labels}) < len(self.labels):
            raise ValueError(
                f"labels must be distinct, whatever their case: {self.labels}"
            )

    @property
    def makeup_labels(self) -> tuple[str, ...]:
        """The distinct make-up exam labels."""
        return tuple(dict.fromkeys(self.makeups.values()))

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels that can affect a score."""
        return (*self.components, *self.makeup_labels)

    def exams_of(self, makeup: str) -> tuple[str, ...]:
        """Return the exams that the given make-up can replace."""
        return tuple(exam for exam, label in self.makeups.items() if label == makeup)


def grade_column(label: str) -> str:
    """Return the name of a label's grade column after pivoting."""
    return label.lower()


def weight_column(label: str) -> str:
    """Return the name of a label's column in the weights table."""
    return f"peso_{label.lower()}"


DEFAULT_SCHEME = GradingScheme()
