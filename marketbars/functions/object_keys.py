"""Decode object-store keys from notifications and map them to safe file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_NAME_LENGTH = 180

# (pattern, replacement) pairs that turn a URL-encoded key into a path valid on any file system.
_PATH_ESCAPE_RULES = (
    (r"\*", "%2A"),
    # The names . and .. are reserved, and many tools treat names starting with . or _ as hidden.
    ("(^|/)([._])", "$1~$2"),
    # Mark directories with a dot and files without one so their names cannot collide.
    (r"(?<=^|/)([^/]*\.[^/]*)?/", "$1~/"),
    (r"/([^/.]*)\z", "/$1!"),
    # Split names over the length limit across subdirectories, keeping the extension intact.
    (f"([^/]{{{_MAX_NAME_LENGTH}}})(?=[^/]{{8}})", "$1,/~"),
)
_ESCAPE_MARKER_PATTERN = "[~!]|,/"


def decode_key(raw_key: Column) -> Column:
    """URL-decode a key once: ``+`` is a space, ``%XX`` a UTF-8 byte, any other ``%`` a literal."""
    return F.try_url_decode(F.regexp_replace(raw_key, "%(?![0-9A-Fa-f]{2})", "%25"))


def is_csv(object_key: Column) -> Column:
    """Check whether a decoded key ends in ``.csv`` (case-insensitive)."""
    return F.lower(object_key).endswith(".csv")


def sequencer_sort_key(sequencer: Column) -> Column:
    """Return a key that sorts hex strings of any length numerically, or null for invalid input."""
    digits = F.upper(F.ltrim(sequencer, F.lit("0")))
    sort_key = F.struct(F.length(digits).alias("length"), digits.alias("digits"))
    return F.when(sequencer.rlike(r"^[0-9A-Fa-f]+\z"), sort_key)


def plain_path(bucket: Column, object_key: Column) -> Column:
    """Return ``bucket/object_key``, or null if it has a ``..`` segment (path traversal)."""
    path = F.concat(bucket, F.lit("/"), object_key)
    return F.when(~path.rlike(r"(^|/)\.\.(/|\z)"), path)


def escaped_path(bucket: Column, object_key: Column) -> Column:
    """Build a unique relative ASCII path for an object, leaving ordinary keys unchanged.

    Keys may contain ``..``, empty or very long segments, names that Spark treats as hidden, and
    names used for both a file and a directory.
    """
    encoded_key = F.replace(F.url_encode(object_key), F.lit("%2F"), F.lit("/"))
    path = F.concat(F.url_encode(bucket), F.lit("/"), encoded_key)
    for pattern, replacement in _PATH_ESCAPE_RULES:
        path = F.regexp_replace(path, pattern, replacement)
    return path


def split_path(path: Column, escaped: bool) -> tuple[Column, Column]:
    """Split a relative path into bucket and object key. Top-level files have a null bucket."""
    if escaped:
        path = F.regexp_replace(path, _ESCAPE_MARKER_PATTERN, "")
    bucket = F.when(path.contains("/"), F.substring_index(path, "/", 1))
    object_key = F.substr(path, F.instr(path, "/") + 1)
    if escaped:
        return F.try_url_decode(bucket), F.try_url_decode(object_key)
    return bucket, object_key
