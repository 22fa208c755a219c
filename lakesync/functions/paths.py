"""Fields carried in landing-file paths.

Landing files put data in their paths, for example
``<scheme>://<host>/landing/_v2/request_logging/<customer>/RECOMMENDATION_REQUEST/<type>/<yyyy>/<MM>/<dd>/<request>.json``.
Positions count segments of the path split on ``/`` from 0, so the scheme,
the empty segment after it and the host take positions 0 to 2.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Positions in the request-logging layout: customer, request type, first
# segment of the yyyy/MM/dd day folder.
CUSTOMER_SEGMENT = 6
REQUEST_TYPE_SEGMENT = 8
REQUEST_DAY_SEGMENT = 9


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def path_segment(col: Column | str, position: int) -> Column:
    """Segment ``position`` (0-based) of a path split on ``/``; NULL past the end.

    Negative positions count from the end: -1 is the last segment.
    """
    parts = F.split(_c(col), "/")
    if position >= 0:
        return F.get(parts, F.lit(position))
    return F.get(parts, F.size(parts) + F.lit(position))


def base_name(col: Column | str) -> Column:
    """The last path segment, extension included."""
    return F.substring_index(_c(col), "/", -1)


def folders_and_names(glob: str) -> tuple[str, str]:
    """A glob of files as the glob of their folders and the pattern of their names.

    Reading ``folders`` with ``pathGlobFilter`` costs one call per folder, where
    a glob of files costs one more for each file.  ``folders`` is a glob even
    if it names one folder, as that may not exist yet.
    """
    folders, _, names = glob.rpartition("/")
    parent, _, last = folders.rpartition("/")
    if last and not set(folders) & set("*?[{"):
        folders = f"{parent}/{{{last}}}"
    return folders or "/", names


def in_day_folders(glob: str, days: Collection[str]) -> str:
    """A glob of files, ``.../*/*/*/<names>``, held to the given ``yyyy/MM/dd`` folders.

    A load that knows where files have landed lists these folders only, however
    much history lies beside them.  Without days, or if the name of one can't
    stand in a glob, the whole glob is kept.
    """
    if not days or any(set(day) & set("*?[]{}\\,^") for day in days):
        return glob
    base, *_, names = glob.rsplit("/", 4)
    return f"{base}/{{{','.join(days)}}}/{names}"


def segment_count(col: Column | str) -> Column:
    return F.size(F.split(_c(col), "/"))


def day_folder(col: Column | str, first_segment: int) -> Column:
    """The date written by the ``yyyy/MM/dd`` folders starting at ``first_segment``."""
    c = _c(col)
    text = F.concat_ws(
        "-",
        path_segment(c, first_segment),
        path_segment(c, first_segment + 1),
        path_segment(c, first_segment + 2),
    )
    return F.try_to_date(text, "yyyy-MM-dd")


def path_fields(df: DataFrame, path_col: str, positions: dict[str, int]) -> DataFrame:
    """Add one column per named path position, e.g. ``{"customer_id": 6}``."""
    return df.withColumns({name: path_segment(path_col, pos) for name, pos in positions.items()})
