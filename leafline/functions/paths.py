"""SQL expressions over slash-separated file paths."""

from collections.abc import Iterable

from leafline.functions.scalars import string_array_literal

JPEG_EXTENSIONS = ("jpg", "jpeg")
IMAGE_EXTENSIONS = ("png", *JPEG_EXTENSIONS)


def file_name(path: str) -> str:
    """Extract the file name: the text after the last slash."""
    return f"substring_index({path}, '/', -1)"


def extension(path: str) -> str:
    """Extract the lowercase file extension, or null if the file name has no dot."""
    return f"if(contains({file_name(path)}, '.'), lower(substring_index({path}, '.', -1)), NULL)"


def has_extension(path: str, extensions: Iterable[str] = IMAGE_EXTENSIONS) -> str:
    """Check whether the lowercased file extension is in ``extensions``. Never returns null."""
    return f"coalesce(array_contains({string_array_literal(extensions)}, {extension(path)}), false)"


def is_safe_relative_path(path: str) -> str:
    """Check whether the path is relative and has no empty, ``.`` or ``..`` segments."""
    return f"NOT arrays_overlap(split({path}, '/'), array('', '.', '..'))"
