"""DuckDB SQL expression builders for the reference queries that tests compare the Spark plans against."""


def finite(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {finite(f'TRY_CAST(trim({text}) AS DOUBLE)')} END"


def period(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}\.(0?[1-9]|1[0-2])') AND {text} NOT LIKE '0000%'
        THEN TRY_CAST(replace({text}, '.', '-') || '-01' AS DATE) END"""


def day(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{4}}((-[0-9]{{2}}){{2}}|(/[0-9]{{2}}){{2}})')
        AND {text} NOT LIKE '0000%' THEN TRY_CAST(replace({text}, '/', '-') AS DATE) END"""


def label(date: str) -> str:
    return f"printf('%04d Q%d', year({date}), quarter({date}))"


def snap_to_zero(value: str) -> str:
    return f"CASE WHEN abs({value}) <= 1e-8 THEN 0 ELSE {value} END"


def growth(value: str, base: str) -> str:
    return snap_to_zero(f"{value} / nullif({base}, 0) - 1")


def full_window_sum(value: str, window_size: int) -> str:
    """Build a trailing sum over the named window ``w``. It is null unless all ``window_size`` rows have a value."""
    frame = f"OVER (w ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({value}) {frame} = {window_size} THEN sum({value}) {frame} END"


def forward_fill(value: str) -> str:
    """Forward-fill with the last non-null value over the named window ``w``."""
    return f"last_value({value} IGNORE NULLS) OVER w"


def format_each(template: str, names: tuple[str, ...]) -> str:
    """Substitute each name for ``{0}`` in the template and join the results with commas."""
    return ", ".join(template.format(name) for name in names)


def format_number(value: str, decimals: int, grouped: bool = False) -> str:
    """Format a number as display text. Thousands separators (``grouped``) are only supported for integers."""
    rounded = f"round(({value})::DECIMAL(38, 6), {decimals})"
    return f"printf('%,d', {rounded}::HUGEINT)" if grouped else f"{rounded}::VARCHAR"
