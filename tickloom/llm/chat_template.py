"""The chat template, and the visitor that flattens a turn's typed parts into it.

    <turn>user<body>What is this? <image:0></turn>
    <turn>assistant<body>A loom.</turn>

A placeholder contains its attachment's index within the turn. In texts and roles, a `<` that would start a control
string is escaped as `&lt;`, and a `&` that would start either escape sequence as `&amp;`. This ensures that every
control string in the output comes from the template. All other text is unchanged.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

TURN, BODY, END = "<turn>", "<body>", "</turn>\n"
# Each of the three markers is one special token for the model.
MARKER_TOKENS = 3

_ESCAPE_PATTERN = re.compile(
    r"<(?=/?turn>|body>|image:|audio:|document:)|&(?=lt;|amp;)"
)
_UNESCAPE_PATTERN = re.compile("&lt;|&amp;")
_TURN_PATTERN = re.compile(f"{TURN}(.*?){BODY}(.*?){END}", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "&lt;" if match[0] == "<" else "&amp;", text
    )


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(lambda match: "<" if match[0] == "&lt;" else "&", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and text of each turn, preserving placeholders."""
    return (
        (unescape(role), unescape(body))
        for role, body in _TURN_PATTERN.findall(formatted)
    )


@dataclass(frozen=True)
class PlaceholderExpansion:
    """Settings for the number of tokens that a model's encoders expand each placeholder into."""

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512


@dataclass
class FlatTurn:
    """A formatted turn. Positions are code point offsets into `text`.

    `text_spans` holds the ranges of its text parts. `plain` holds the tokenizer inputs: the role and the text parts.
    """

    text: str
    plain: list[str]
    text_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)


class TurnFlattener:
    """Visits the parts of one turn in order, dispatching a part of type `x` to `visit_x`.

    Null parts are skipped, and a missing type defaults to text. A missing, non-positive or non-finite size counts
    as one tile, token or page. Parts of unknown types are treated as documents.
    """

    def __init__(self, role: str, expansion: PlaceholderExpansion) -> None:
        self._expansion = expansion
        self._turn = FlatTurn(TURN + escape(role) + BODY, [escape(role)])
        self._waiting: list[str] = []

    def flatten(self, parts: Iterable[dict | None]) -> FlatTurn:
        for part in filter(None, parts):
            getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_document)(
                part
            )
        self._write_text()
        self._turn.text += END
        return self._turn

    def visit_text(self, part: dict) -> None:
        # Buffer adjacent text parts and escape them together, since a control string could span them.
        self._waiting.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        tiles_x, tiles_y = (
            _count_units(part.get(dim), 1 / self._expansion.tile_pixels)
            for dim in ("width", "height")
        )
        self._attach("image", part, tiles_x * tiles_y * self._expansion.tokens_per_tile)

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio",
            part,
            _count_units(part.get("seconds"), self._expansion.tokens_per_second),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document",
            part,
            _count_units(part.get("pages"), 1) * self._expansion.tokens_per_page,
        )

    def _attach(self, part_type: str, part: dict, num_tokens: int) -> None:
        self._write_text()
        span = self._write(f"<{part_type}:{len(self._turn.attachments)}>")
        self._turn.attachments.append(
            {**span, "type": part_type, "uri": part.get("uri"), "n_tokens": num_tokens}
        )

    def _write_text(self) -> None:
        if text := escape("".join(self._waiting)):
            self._turn.text_spans.append(self._write(text))
            self._turn.plain.append(text)
        self._waiting.clear()

    def _write(self, text: str) -> dict:
        self._turn.text += text
        return {"start": len(self._turn.text) - len(text), "stop": len(self._turn.text)}


def _count_units(size: float | None, rate: float) -> int:
    """Return `size * rate` rounded up, with a minimum of 1."""
    return (
        max(1, math.ceil(round(size * rate, 6)))
        if size is not None and math.isfinite(size)
        else 1
    )
