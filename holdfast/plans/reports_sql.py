"""DuckDB reference query used to test the only `reports` result expressible in SQL."""

from holdfast.plans.explanation_sql import explained_ranking_sql

ACTIVE_AT_RISK = explained_ranking_sql("forest")
