"""Zone rules that flag whether a measure meets the standard for the participant's age and sex."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cohortflow.functions.columns import literal, quote


@dataclass(frozen=True)
class Standard:
    """A passing threshold for an inclusive age range. An omitted age bound or sex imposes no restriction."""

    mark: float
    from_age: float | None = None
    to_age: float | None = None
    sex: int | None = None

    @classmethod
    def by_age(
        cls, thresholds: Mapping[int, float], sex: int | None = None
    ) -> tuple["Standard", ...]:
        """Build one standard per year of age."""
        return tuple(
            cls(threshold, age, age, sex) for age, threshold in thresholds.items()
        )

    def covers(self, sex: int, age: float) -> bool:
        """Return whether the standard applies to a participant."""
        meets_min_age = self.from_age is None or age >= self.from_age
        meets_max_age = self.to_age is None or age <= self.to_age
        return self.sex in (None, sex) and meets_min_age and meets_max_age


@dataclass(frozen=True)
class ZoneRule:
    """The standards for one measure. If ``sexes`` is set, the zone is null for any other sex code."""

    measure: str
    standards: tuple[Standard, ...]
    sexes: tuple[int, ...] = ()
    age: str = "age"
    sex: str = "sex"

    @property
    def inputs(self) -> list[str]:
        """The columns that the rule reads."""
        uses_sex = self.sexes or any(
            standard.sex is not None for standard in self.standards
        )
        return [self.measure, self.age, *([self.sex] if uses_sex else [])]

    def zone(self) -> Column:
        """Return 1 if the row meets an applicable standard, 0 if not, and null if any input is null."""
        return expr(self.sql())

    def sql(self) -> str:
        """Return the zone expression as a SQL string."""
        input_checks = [f"{quote(name)} IS NOT NULL" for name in self.inputs]
        if self.sexes:
            input_checks.append(
                f"{quote(self.sex)} IN ({', '.join(map(literal, self.sexes))})"
            )
        meets_any = " OR ".join(map(self._meets, self.standards))
        return f"if({' AND '.join(input_checks)}, int({meets_any}), NULL)"

    def _meets(self, standard: Standard) -> str:
        conditions = [
            (self.measure, ">=", standard.mark),
            (self.age, ">=", standard.from_age),
            (self.age, "<=", standard.to_age),
            (self.sex, "=", standard.sex),
        ]
        return " AND ".join(
            f"{quote(name)} {op} {literal(bound)}"
            for name, op, bound in conditions
            if bound is not None
        )
