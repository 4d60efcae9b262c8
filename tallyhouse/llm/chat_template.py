"""Chat template for rendering and parsing conversations, with turn markers and reversible escaping."""

import re

# Opening and closing markers by role. Other roles are written by name between ROLE_MARKERS.
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE_MARKERS = ("[ROLE]", "[/ROLE]")
GENERIC_END_MARKER = "[/TURN]"
CONTROL_STRINGS = (
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    *ROLE_MARKERS,
    GENERIC_END_MARKER,
    "<|endoftext|>",
)

_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in TURN_MARKERS.items()}


def escape(text: str) -> str:
    """Double each backslash, then insert one after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped body and closing marker."""
    opening, closing = TURN_MARKERS.get(role) or (
        escape(role).join(ROLE_MARKERS),
        GENERIC_END_MARKER,
    )
    return opening, escape(text), closing


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation back into its ordered (role, text) turns."""
    parts = _CONTROL_PATTERN.split(formatted)
    turns, custom_role = [], ""
    for marker, content in zip(parts[1::2], parts[2::2]):
        if marker == ROLE_MARKERS[0]:
            custom_role = unescape(content)
        elif marker == ROLE_MARKERS[1] or marker in _ROLE_BY_MARKER:
            turns.append((_ROLE_BY_MARKER.get(marker, custom_role), unescape(content)))
    return turns
