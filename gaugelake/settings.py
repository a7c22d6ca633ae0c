"""Configuration options for loading exports."""

import codecs
from dataclasses import dataclass
from typing import Literal

# Defaults for logger output: the file name substring of the exports to load, and the encodings to try in order.
DEFAULT_NAME_PATTERNS = ("USER",)
DEFAULT_ENCODINGS = ("utf8", "shift-jis", "cp932")

ALLOWED_VALUES = {
    "last_column": ("drop", "auto"),
    "keep": ("first", "last"),
    "on_fault": ("refuse", "skip"),
}


@dataclass(frozen=True)
class LoadSettings:
    """Settings that control which exports are loaded and how they are parsed.

    Attributes:
        name_patterns: Case-sensitive substrings. An export is loaded if any occurs in its base name or, inside an
            archive, in its full member path. The empty pattern matches every export.
        encodings: Python codec names. The first one that decodes the entire export is used.
        recursive: Whether to also read files in subdirectories.
        any_suffix: Treat every file as a standalone export instead of detecting exports and archives by extension.
        last_column: ``drop`` always drops an export's last column, which handles trailing commas but loses an item
            if lines have none. ``auto`` drops it only if it is unnamed in the header.
        keep: Which record to keep, in read order, when deduplicating a batch by time and item.
        on_fault: ``refuse`` fails the load on a corrupt archive or malformed line. ``skip`` reports it and continues.
            Undecodable exports are reported and skipped in both modes.
    """

    name_patterns: tuple[str, ...] = DEFAULT_NAME_PATTERNS
    encodings: tuple[str, ...] = DEFAULT_ENCODINGS
    recursive: bool = False
    any_suffix: bool = False
    last_column: Literal["drop", "auto"] = "drop"
    keep: Literal["first", "last"] = "first"
    on_fault: Literal["refuse", "skip"] = "refuse"

    def __post_init__(self) -> None:
        for name in ("name_patterns", "encodings"):
            if isinstance(getattr(self, name), str) or not getattr(self, name):
                raise ValueError(f"{name} must be a non-empty sequence of strings")
        for name, choices in ALLOWED_VALUES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )
        for encoding in self.encodings:
            if codecs.decode(b"\r\n", encoding, "replace") != "\r\n":
                raise ValueError(
                    f"{encoding} doesn't write line ends as ASCII, so its files can't be cut into lines"
                )


SKIP_FAULTS = LoadSettings(on_fault="skip")
ALL_FOLDERS = LoadSettings(recursive=True, on_fault="skip")
EVERY_EXPORT = LoadSettings(name_patterns=("",), recursive=True, on_fault="skip")
