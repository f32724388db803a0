"""Column lists and SQL fragments shared across queries."""

from collections.abc import Iterable

PASSENGER_STRING_COLUMNS = ("full_name", "sex", "ticket", "cabin", "embarked")
PASSENGER_NUMERIC_COLUMNS = ("pclass", "age", "sibsp", "parch", "fare")
PASSENGER_CATEGORICAL_COLUMNS = ("sex", "cabin", "embarked")

SURVEY_ID_COLUMNS = ("response_id", "passenger_id")
SURVEY_LABEL_COLUMN = "would_return"
SURVEY_DATETIME_COLUMNS = ("submitted_at", "travel_date")
SURVEY_CATEGORICAL_COLUMNS = (
    "vessel",
    "deck",
    "channel",
    "home_town",
    "occupation",
    "meal_plan",
    "sitting",
    "loyalty_tier",
)

# The SQL builders cannot inspect table schemas, so column types are declared explicitly below.
PASSENGER_TYPES = {
    "pclass": "int",
    "full_name": "varchar",
    "sex": "varchar",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "ticket": "varchar",
    "fare": "double",
    "cabin": "varchar",
    "embarked": "varchar",
}
_RATING_TOPICS = (
    "cabin",
    "food",
    "crew",
    "price",
    "boarding",
    "comfort",
    "shows",
    "spa",
)
SURVEY_STRING_TYPES = dict.fromkeys((*SURVEY_CATEGORICAL_COLUMNS, "remarks"), "varchar")
SURVEY_NUMERIC_TYPES = {
    **dict.fromkeys(
        ("nights", "earlier_trips", "delay_minutes", "form_version"), "int"
    ),
    **{f"rating_{topic}": "int" for topic in _RATING_TOPICS},
    "loyalty_points": "bigint",
    **dict.fromkeys(("luggage_kg", "distance_km", "refund_amount"), "double"),
    "onboard_spend": "decimal(10,2)",
}
SURVEY_BOOLEAN_TYPES = {"seasick": "boolean", "insured": "boolean"}
SURVEY_ANSWER_TYPES = SURVEY_STRING_TYPES | SURVEY_NUMERIC_TYPES | SURVEY_BOOLEAN_TYPES
SURVEY_COLUMNS = (
    *SURVEY_ID_COLUMNS,
    *SURVEY_DATETIME_COLUMNS,
    SURVEY_LABEL_COLUMN,
    *SURVEY_ANSWER_TYPES,
)


def sql_union_per_column(columns: Iterable[str], template: str) -> str:
    """Build a ``UNION ALL`` of ``template`` with each column name substituted for ``{c}``."""
    return "\nUNION ALL\n".join(f"({template.format(c=name)})" for name in columns)


def sql_unpivot(table: str, columns: Iterable[str], id_columns: str = "") -> str:
    """Build SQL that unpivots to ``column_name`` and ``column_value``, plus ``id_columns``."""
    template = f"SELECT '{{c}}' AS column_name, {{c}}::varchar AS column_value, {id_columns} FROM {table}"
    return sql_union_per_column(columns, template)


def sql_nan_to_null(name: str) -> str:
    """Build an expression that casts a column to double and replaces NaN with null.

    NaN is detected by string matching because DuckDB evaluates ``isnan`` using Parquet
    statistics, which omit NaN.
    """
    return f"if({name}::varchar LIKE '%nan', NULL, {name}::double)"


def sql_mode(name: str, table: str) -> str:
    """Build a subquery for a column's mode, breaking ties by the smallest value."""
    return (
        f"(SELECT m.{name} FROM {table} m WHERE m.{name} IS NOT NULL"
        " GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    )


def sql_impute_column(name: str, sql_type: str, table: str) -> str:
    """Build an expression that imputes a column with its mean or mode in ``table``."""
    if sql_type in ("varchar", "boolean"):
        return f"coalesce({name}, {sql_mode(name, table)})"
    if sql_type == "double":
        value_expr = sql_nan_to_null(name)
        return (
            f"coalesce({value_expr}, (SELECT avg({value_expr}) FROM {table}), {name})"
        )
    sum_expr = f"sum({name})"
    count_expr = f"count({name})"
    mean_cents_expr = f"sign({sum_expr}) * ((abs({sum_expr}) * 200 + {count_expr})::hugeint // (2 * {count_expr}))"
    mean_expr = (
        f"({mean_cents_expr})::bigint * 0.01"
        if sql_type == "decimal(10,2)"
        else f"{sum_expr} // {count_expr}"
    )
    return f"coalesce({name}, (SELECT {mean_expr} FROM {table})::{sql_type})"


def sql_impute_columns(column_types: dict[str, str], table: str) -> str:
    """Build a select list of :func:`sql_impute_column` expressions."""
    return ",\n".join(
        f"{sql_impute_column(name, sql_type, table)} AS {name}"
        for name, sql_type in column_types.items()
    )


def sql_statistics(table: str, count_alias: str) -> str:
    """Build a query for the row count, null count, mean and mode of each passenger column."""
    count_exprs = f"'{{c}}' AS column_name, count(*) AS {count_alias}, count(*) - count({{c}}) AS null_count"
    mean_template = f"SELECT {count_exprs}, avg({sql_nan_to_null('{c}')}) AS mean, NULL AS mode_value FROM {table}"
    mode_template = f"SELECT {count_exprs}, NULL, {sql_mode('{c}', table)} FROM {table}"
    numeric_sql = sql_union_per_column(PASSENGER_NUMERIC_COLUMNS, mean_template)
    string_sql = sql_union_per_column(PASSENGER_STRING_COLUMNS, mode_template)
    return f"{numeric_sql}\nUNION ALL\n{string_sql}"
