"""Column utilities and SQL expression builders shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirevault.functions.expressions import aliased_columns

# Null-safe document join key: the struct is never null and matches even when the id is null.
DOCUMENT_KEY = (
    "named_struct('id', bigint(doc_id), 'digest', xxhash64(coalesce(text, '')))"
)
UTF8_TEXT = "make_valid_utf8(coalesce(text, ''))"
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def stash_columns(rows: DataFrame, **temp_exprs: str) -> DataFrame:
    """Add ``temp_exprs`` as columns, aliasing input columns by position to avoid collisions."""
    input_exprs = {
        f"_input{i}": _quote_identifier(name) for i, name in enumerate(rows.columns)
    }
    return rows.select(*aliased_columns(**input_exprs, **temp_exprs))


def restore_columns(
    rows: DataFrame, original_df: DataFrame, **outputs: str
) -> DataFrame:
    """Undo ``stash_columns``, replacing or appending the columns given in ``outputs``."""
    restored_exprs = [
        f"{outputs.pop(name.lower(), f'_input{i}')} AS {_quote_identifier(name)}"
        for i, name in enumerate(original_df.columns)
    ]
    return rows.selectExpr(
        *restored_exprs, *(f"{sql} AS {name}" for name, sql in outputs.items())
    )


def let(result: str, **bindings: str) -> str:
    """Build SQL that evaluates ``result`` with ``bindings``, which may reference earlier ones.

    Each binding is evaluated once per row. A column cannot guarantee this: the optimizer may
    inline its expression into a lambda, where it is re-evaluated for every array element.
    """
    for name, sql in reversed(bindings.items()):
        result = f"transform(array({sql}), {name} -> {result})[0]"
    return result


def with_struct_fields(rows: DataFrame, struct_expr: str) -> DataFrame:
    """Add an expensive struct's fields as columns so downstream filters do not recompute it."""
    return rows.selectExpr("*", f"inline(array({struct_expr}))")


def window_starts(array: str, width: int | str) -> str:
    """Build SQL for the 1-based start index of each sliding window of ``width`` array elements."""
    return f"IF(size({array}) >= {width}, sequence(1, size({array}) - {width} + 1), array())"


def window_hashes(array: str, width: int) -> str:
    """Build SQL to hash each sliding window of ``width`` elements by combining two shorter ones."""
    hashes, current_width = array, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        size = f"greatest(size(shorter) - {step}, 0)"
        left = f"slice(shorter, 1, {size})"
        right = f"slice(shorter, {1 + step}, {size})"
        hashes = let(
            f"zip_with({left}, {right}, (a, b) -> xxhash64(a, b))", shorter=hashes
        )
        current_width += step
    return hashes if width > 1 else f"transform({array}, a -> xxhash64(a))"


def covered_length(spans: str) -> str:
    """Build SQL for the length of the union of an array of half-open ``(start, stop)`` spans."""
    return f"""aggregate(
        sort_array({spans}),
        named_struct('covered', 0L, 'reached', 0),
        (so_far, span) -> named_struct(
            'covered',
            so_far.covered + greatest(span.stop - greatest(span.start, so_far.reached), 0),
            'reached', greatest(span.stop, so_far.reached)),
        so_far -> so_far.covered)"""


def remove_lines(text: str, line_numbers: str) -> str:
    """Build SQL to remove the lines of ``text`` listed in the 0-based ``line_numbers`` array."""
    retained_indices = f"array_except(sequence(0, size(lines) - 1), {line_numbers})"
    joined_lines = (
        rf"concat_ws('\n', transform({retained_indices}, line_no -> lines[line_no]))"
    )
    filtered_text = let(joined_lines, lines=rf"split({text}, '\n')")
    return f"IF(size({line_numbers}) > 0, {filtered_text}, {text})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
