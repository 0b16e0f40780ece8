"""Tagsets: JSON documents that define which features an export includes.

A tagset has up to four lists. ``includeByPresence`` and ``excludeByPresence`` hold tag names;
``includeByValue`` and ``excludeByValue`` hold ``{"tagName": ..., "values": [...]}``. Other keys are ignored.
"""

import json
import logging
import posixpath
from dataclasses import dataclass, replace
from importlib import resources

from pyspark.sql import DataFrame

from mapslice import files, schema

log = logging.getLogger(__name__)


class InvalidTagset(ValueError):
    pass


@dataclass(frozen=True)
class Rule:
    """A predicate on one tag: matches any of ``values`` as a substring, or checks presence if ``values`` is empty."""

    tag: str
    values: tuple[str, ...] = ()


@dataclass(frozen=True)
class Tagset:
    name: str
    include: tuple[Rule, ...] = ()
    exclude: tuple[Rule, ...] = ()

    @property
    def rules(self) -> tuple[Rule, ...]:
        return self.include + self.exclude

    def for_layer(self, layer: str) -> "Tagset":
        """Return a copy with only the rules on tags that the layer can be filtered by."""
        filterable_tags = set(schema.filterable_tags(layer))
        return replace(
            self,
            include=tuple(rule for rule in self.include if rule.tag in filterable_tags),
            exclude=tuple(rule for rule in self.exclude if rule.tag in filterable_tags),
        )


def parse_tagset(name: str, body: str | bytes) -> Tagset:
    """Parse and validate a JSON tagset. Raises :class:`InvalidTagset` with the reason if it is invalid."""

    def fail(reason: str):
        raise InvalidTagset(f"tagset {name!r}: {reason}")

    def validate_list(item_type: type, value, field_name: str) -> list:
        if not isinstance(value, list) or not all(
            isinstance(entry, item_type) for entry in value
        ):
            fail(
                f"{field_name} must be a list of {'strings' if item_type is str else 'objects'}"
            )
        return value

    def parse_rules(action: str) -> tuple[Rule, ...]:
        presence_key = f"{action}ByPresence"
        value_key = f"{action}ByValue"
        rules = [
            Rule(tag)
            for tag in validate_list(str, document.get(presence_key, []), presence_key)
        ]
        for entry in validate_list(dict, document.get(value_key, []), value_key):
            if not isinstance(entry.get("tagName"), str) or not entry.get("values"):
                fail(
                    f"each entry of {value_key} needs a tagName and at least one value"
                )
            rules.append(
                Rule(
                    entry["tagName"],
                    tuple(validate_list(str, entry["values"], "values")),
                )
            )
        return tuple(rules)

    try:
        document = json.loads(body, parse_constant=_reject_constant)
    except (ValueError, RecursionError) as error:
        fail(f"not JSON ({error})")
    if not isinstance(document, dict):
        fail("not a JSON object")
    return Tagset(name, parse_rules("include"), parse_rules("exclude"))


def _reject_constant(word: str):
    raise ValueError(f"{word} is not a JSON value")


def read_tagset(path: str) -> Tagset:
    """Read a tagset from a JSON file and name it after the file."""
    return parse_tagset(
        posixpath.basename(path).removesuffix(".json"), files.read_bytes(path)
    )


def preset_names() -> list[str]:
    presets_dir = resources.files("mapslice") / "presets"
    return sorted(
        entry.name.removesuffix(".json")
        for entry in presets_dir.iterdir()
        if entry.name.endswith(".json")
    )


def preset(name: str) -> Tagset:
    """Load a tagset that ships with the package."""
    schema.validate_choice(name, preset_names(), "preset")
    return parse_tagset(
        name, (resources.files("mapslice") / "presets" / f"{name}.json").read_bytes()
    )


def load_tagset(source: Tagset | str) -> Tagset:
    """Resolve a :class:`Tagset` instance, preset name or JSON file path to a tagset."""
    if isinstance(source, Tagset):
        return source
    return preset(source) if source in preset_names() else read_tagset(source)


def tagset_bodies(df: DataFrame) -> dict[str, str]:
    """Collect a ``(tagset, body)`` config table into a mapping of tagset name to JSON text."""
    return dict(sorted(df.select("tagset", "body").toLocalIterator()))


def parse_tagsets(df: DataFrame) -> tuple[list[Tagset], dict[str, str]]:
    """Parse a ``(tagset, body)`` table into valid tagsets and error messages by name. Errors are also logged."""
    tagsets, errors = [], {}
    for name, body in tagset_bodies(df).items():
        try:
            tagsets.append(parse_tagset(name, body))
        except InvalidTagset as error:
            log.warning("skipping %s", error)
            errors[name] = str(error)
    return tagsets, errors
