"""Chat templates for rendering a conversation as text and parsing it back into turns."""

import re
from collections.abc import Iterator, Mapping, Sequence

from tillhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Opening and closing special tokens for each role.
INSTRUCT_MARKERS = {
    "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}


class ChatTemplate:
    r"""Delimits turns with special tokens and escapes text to prevent special token injection.

    For a role not in ``markers``, the role name is written between the first two
    ``fallback_markers``. A special token inside a turn's text is escaped by inserting a backslash
    after its first character, even if it already has backslashes there: ``</s>`` becomes
    ``<\/s>``. All other text, including backslashes, is unchanged.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = INSTRUCT_MARKERS,
        bos_token: str = "<s>",
        fallback_markers: Sequence[str] = ("[ROLE]", "[TEXT]", "[/TEXT]"),
    ):
        self.begin = bos_token
        self._markers = dict(markers)
        self._other_role = tuple(fallback_markers)
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        tokens = (
            bos_token,
            *(marker for pair in markers.values() for marker in pair),
            *fallback_markers,
        )
        self.controls = tuple(dict.fromkeys(filter(None, tokens)))
        if not all(
            re.fullmatch(r"[<\[][^<>\[\]\\]+[>\]]", token) for token in self.controls
        ):
            raise ValueError("a control string must be a name in one pair of brackets")
        if len(self._roles) < len(markers) or not all(
            closing for _, closing in markers.values()
        ):
            raise ValueError("each role needs an opening of its own, and a closing")

        self._control = re.compile(f"({'|'.join(map(re.escape, self.controls))})")
        lookarounds = (
            rf"(?<={re.escape(c[0])})(?=\\*+{re.escape(c[1:])})" for c in self.controls
        )
        pattern = rf"([<\[])(?:{'|'.join(lookarounds)})"
        self._unescaped = re.compile(pattern)
        self._escaped = re.compile(rf"{pattern}\\")

    def escape(self, text: str) -> str:
        """Escape all special tokens in ``text``."""
        return self._unescaped.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape``."""
        return self._escaped.sub(r"\1", text)

    def render_turn(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's opening marker, escaped text and closing marker."""
        prefix, separator, suffix = self._other_role
        opening, closing = self._markers.get(
            role, (prefix + self.escape(role) + separator, suffix)
        )
        return opening, self.escape(text), closing

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn of a ``rendered`` conversation."""
        segments = iter(self._control.split(rendered.removeprefix(self.begin)))
        pairs = zip(segments, segments)
        for text, token in pairs:
            if token == self._other_role[0]:
                role = self.unescape(next(pairs)[0])
                text = next(pairs)[0]
            elif token in self._roles:
                role, text = self._roles[token], next(pairs)[0]
            else:
                role = self._roles[""]
            yield role, self.unescape(text)
