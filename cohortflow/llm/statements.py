"""DuckDB SQL equivalents of two corpus jobs at their default settings."""

from importlib import resources

SIMILAR_GROUPS_SQL = (resources.files(__package__) / "similar_groups.sql").read_text()
RANKED_COLLOCATIONS_SQL = (
    resources.files(__package__) / "ranked_collocations.sql"
).read_text()
