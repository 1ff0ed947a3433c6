"""Column expressions over patches, blob contents and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlens.functions.cve_fields import ascii_lower

# Line breaks that Python's str.splitlines honours: CRLF, LF, CR, VT, FF, FS,
# GS, RS, NEL, LS and PS.
SPLITLINES_PATTERN = "\\r\\n|[\\n\\r\\u000B\\u000C\\u001C\\u001D\\u001E\\u0085\\u2028\\u2029]"

# Extensions of the two file profiles.  The dataset profile ignores ASCII case,
# the module profile takes lower case only.
DATASET_EXTENSIONS = [".c", ".h", ".py"]
MODULE_EXTENSIONS = [".c", ".h", ".cpp", ".hpp", ".py"]


def _count(lines: Column, pred) -> Column:
    return F.size(F.filter(lines, pred)).cast("long")


def hunk_lines(patch: Column) -> Column:
    """Lines of a unified diff from its first '@@' line on, split at LF only."""
    at = F.locate("\n@@", patch)
    body = F.when(patch.startswith("@@"), patch).when(at > 0, F.substr(patch, at + 1)).otherwise(F.lit(""))
    return F.split(body, "\n")


def patch_added(patch: Column) -> Column:
    """Changed lines starting '+' inside hunks; 0 for a null patch."""
    return F.coalesce(_count(hunk_lines(patch), lambda x: x.startswith("+")), F.lit(0).cast("long"))


def patch_deleted(patch: Column) -> Column:
    """Changed lines starting '-' inside hunks; 0 for a null patch."""
    return F.coalesce(_count(hunk_lines(patch), lambda x: x.startswith("-")), F.lit(0).cast("long"))


def patch_plus_compat(patch: Column) -> Column:
    """Lines starting '+' but not '+++', split as Python's splitlines does."""
    lines = F.split(patch, SPLITLINES_PATTERN)
    return F.coalesce(_count(lines, lambda x: x.startswith("+") & ~x.startswith("+++")), F.lit(0).cast("long"))


def patch_minus_compat(patch: Column) -> Column:
    """Lines starting '-' but not '---', split as Python's splitlines does."""
    lines = F.split(patch, SPLITLINES_PATTERN)
    return F.coalesce(_count(lines, lambda x: x.startswith("-") & ~x.startswith("---")), F.lit(0).cast("long"))


def blob_line_count(content: Column) -> Column:
    """LF count plus one for an unterminated last line; 0 for empty or non-UTF-8 content."""
    text = content.cast("string")
    lf = (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))).cast("long")
    unterminated = F.when((F.length(text) > 0) & ~text.endswith("\n"), F.lit(1)).otherwise(F.lit(0))
    return F.when(content.isNull(), F.lit(0).cast("long")).when(
        F.is_valid_utf8(text), lf + unterminated
    ).otherwise(F.lit(0).cast("long"))


def directory_of(path: Column) -> Column:
    """The part of a path before its last '/', '' for a top-level file."""
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def in_git_directory(path: Column) -> Column:
    return directory_of(path).contains(".git")


def in_dataset_profile(path: Column) -> Column:
    """.c, .h or .py in any ASCII case, outside any directory containing '.git'."""
    low = ascii_lower(path)
    ext = F.lit(False)
    for e in DATASET_EXTENSIONS:
        ext = ext | low.endswith(e)
    return ext & ~in_git_directory(path)


def in_module_profile(path: Column) -> Column:
    """.c, .h, .cpp, .hpp or .py in lower case, outside any directory containing '.git'."""
    ext = F.lit(False)
    for e in MODULE_EXTENSIONS:
        ext = ext | path.endswith(e)
    return ext & ~in_git_directory(path)


def safe_average(total: Column, n: Column) -> Column:
    """total / n to two decimals rounded from the binary value (as Python's round); 0 when n is 0."""
    q = F.try_divide(total.cast("double"), n.cast("double"))
    text = F.format_number(q, 2)
    return F.coalesce(F.regexp_replace(text, ",", "").cast("double"), F.lit(0.0))


def two_decimals(x: Column) -> Column:
    """A number as text with exactly two decimals, correctly rounded from its binary value."""
    return F.regexp_replace(F.format_number(x, 2), ",", "")
