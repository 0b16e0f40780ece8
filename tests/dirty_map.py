"""A small synthetic map full of nulls, duplicates, dangling references, coincident geometries and corrupt files."""

import json
import random
from datetime import timedelta
from xml.sax.saxutils import quoteattr

from mapslice.schema import tag_column
from tests import builders
from tests.brute_force import planar
from tests.builders import NOON, box

VALUES = {
    "admin_level": ["2", "4", " 04", "1", "10", "4;6"],
    "area": ["yes", "no"],
    "boundary": ["administrative", " National_Park", "political"],
    "bridge": ["yes", "low water crossing"],
    "building": ["yes", "", "House", "house "],
    "disused": ["yes", "no"],
    "ele": ["12 ft", "high"],
    "highway": ["primary", "Primary_link", "trunk_link", " track", "footway"],
    "intermittent": ["yes", " No"],
    "landuse": ["farmland", "Forest "],
    "layer": ["-1", "+2", "1.5", "123456789"],
    "name": ["Ñu", " padded ", "", 'a "b",\nc', "é" * 200],
    "natural": ["water", "coastline", "Waterhole"],
    "note": ["has no column", "a=b|c"],
    "place": ["town", "no"],
    "railway": ["rail"],
    "tower:type": ["watch"],
    "tracktype": ["grade2", "grade6"],
    "waterway": ["river", "Canal", "no"],
}
TAGSETS = {
    "rural_water": {
        "includeByPresence": ["waterway"],
        "includeByValue": [{"tagName": "natural", "values": ["w_ter"]}],
    },
    "farm_land": {
        "includeByValue": [{"tagName": "landuse", "values": ["FARM"]}],
        "excludeByPresence": ["disused"],
    },
    "lost_on_points": {"includeByPresence": ["tracktype", "name", "name"]},
    "only_excludes": {"excludeByValue": [{"tagName": "tower:type", "values": ["x"]}]},
    "everything": {},
    "invalid": {"includeByPresence": "highway"},
}
AREA_NAMES = {
    "region": ["Lakes & Uplands", "lakes & uplands", "Far-Reach"],
    "country": ["Olm Darra", "OLM DARRA", "Île d'Orvey", "a-b", "ab", None],
    "province": [
        "High Marches",
        "high marches",
        "High Marches",
        "High Marches",
        "?",
        None,
    ],
}
COUNTRIES = ["Olm Darra", "olm darra", "Elsewhere", None, "..", "Olm Darra"]


class DirtyMap:
    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.pick, self.number = self.chance.choice, self.chance.randint

    def tables(self) -> dict[str, list[dict]]:
        stored_elements = [
            element | {"dataset": dataset}
            for dataset in ("west", "east", "unwatched")
            for element in self.elements()
        ]
        changes = [self.change(change_no) for change_no in range(150)]
        areas = [f"land/isle-{i}" for i in range(6)]
        return {
            **builders.element_tables(*stored_elements),
            "map_changes": changes + changes[:20],
            "mirror_state": [
                {"dataset": "west", "last_seq": 998, "since_cleanup": 3},
                {"dataset": "east", "last_seq": 1000},
                {"dataset": "idle", "last_seq": 1, "since_cleanup": 7},
            ],
            **{
                f"layer_{layer}s": self.layer(layer)
                for layer in ("point", "line", "polygon")
            },
            "boundaries": self.boundaries(),
            "tagsets": [
                {"tagset": name, "body": json.dumps(body)}
                for name, body in TAGSETS.items()
            ],
            "landed_files": [
                file
                for fault, area in enumerate(areas)
                for file in self.downloads(area, fault)
            ],
            "feed_pages": [
                *(builders.index_page(area, 997) for area in areas[1:] * 2),
                builders.index_page(areas[0], 999)
                | {"fetched_at": NOON + timedelta(1)},
                builders.index_page("west", 1000),
                builders.index_page("east", 1000) | {"html": None},
            ],
        }

    def tags(self) -> dict[str, str]:
        return {
            key: self.pick(VALUES[key])
            for key in self.chance.sample(sorted(VALUES), self.number(0, 6))
        }

    def position(self) -> tuple[float, float]:
        return self.number(-16, 16) / 16, self.number(-16, 16) / 16

    def piece(self, size: float) -> list:
        x, y = self.position()
        shell = self.pick(
            [
                box(x, y, x + size, y + size),
                [(x, y), (x, y + size), (x + size, y), (x, y)],
            ]
        )
        return [shell, box(x + size / 8, y + size / 8, x + size / 4, y + size / 4)][
            : self.number(1, 2)
        ]

    def boundaries(self) -> list[dict]:
        rows = []
        for level, names in AREA_NAMES.items():
            for name, country in zip(names, COUNTRIES):
                row = builders.boundary(
                    len(rows),
                    level,
                    name,
                    self.piece(1),
                    self.piece(0.5),
                    country=country,
                )
                zero_area = [
                    builders.geom("line", [box(-2, -2, 2, 2)]),
                    builders.geom("polygon", [box(-2, 0, 2, 0)]),
                ]
                rows.append(row | {"the_geom": row["the_geom"] + zero_area})
        return [
            *rows,
            builders.boundary(98, "country", "Void"),
            builders.boundary(99, "region", "Null") | {"the_geom": None},
        ]

    def layer(self, layer: str) -> list[dict]:
        rows = []
        for _ in range(120):
            tags, rings = self.tags(), self.piece(self.pick([1 / 32, 1 / 32, 1 / 4, 1]))
            if "highway" in tags:
                tags["surface"] = self.pick(
                    [None, "Asphalt " if "r" in tags["highway"] else "dirt"]
                )
            parts = {
                "point": [[rings[0][:1]]],
                "line": [[ring[:3]] for ring in rings],
                "polygon": [rings],
            }[layer]
            rows.append(
                {
                    **{tag_column(key): value for key, value in tags.items()},
                    "osm_id": self.pick([None, *range(-10, 80)]),
                    "dataset": self.pick(["velmara", "east_orvanta", "ice_shelf"]),
                    "way_area": self.pick(
                        [None, *[float(planar.ring_area(rings[0]))] * 9]
                    ),
                    "geom": builders.geom(layer, *parts),
                }
            )
        copies = [row | {"dataset": "velmara"} for row in rows[:30]] + [
            row | {"osm_id": None} for row in rows[:5] * 2
        ]
        return (
            rows
            + copies
            + [row | {"dataset": "velmara", "z_order": 1} for row in rows[20:40]]
        )

    def element(self, kind: str, element_id: int) -> dict:
        if kind == "node":
            element = builders.node(element_id, *self.position())
        elif kind == "way":
            nodes = [self.number(1, 46) for _ in range(self.number(0, 5))]
            element = builders.way(element_id, nodes + nodes[: self.pick([0, 1, 1])])
        else:
            members = (
                f"{self.pick('wwwnr')}{self.number(1, 33)}"
                for _ in range(self.number(0, 3))
            )
            element = builders.relation(
                element_id,
                " ".join(members),
                type=self.pick(["multipolygon", "boundary", "route"]),
            )
        edit_metadata = {
            "version": self.number(1, 3),
            "uid": self.pick([0, 1, 2]),
            "edited_at": NOON + timedelta(hours=self.number(0, 40)),
        }
        return (
            element
            | {name: value for name, value in edit_metadata.items() if value}
            | {"tags": [*element["tags"], *self.tags().items()]}
        )

    def elements(self) -> list[dict]:
        return [
            self.element(kind, n + 1)
            for kind, count in (("node", 40), ("way", 30), ("relation", 25))
            for n in range(count)
        ]

    def change(self, change_no: int) -> dict:
        change = self.element(
            self.pick(["node", "node", "way", "relation"]), self.number(1, 46)
        ) | {
            "change_no": change_no,
            "op": self.pick(["create", "modify", "modify", "delete"]),
            "dataset": self.pick(["west", "west", "east", "unwatched"]),
            "seq": self.number(997, 1002),
            "landed_at": NOON + timedelta(self.number(0, 9)),
        }
        return change | dict.fromkeys(
            self.pick([(), (), (), ("lon", "nodes", "members"), ("tags",)])
        )

    def diff(self, n_changes: int) -> bytes:
        blocks = []
        for change in map(self.change, range(n_changes)):
            attrs = "".join(
                f' {name}="{change[name]}"'
                for name in ("id", "uid", "lon", "lat")
                if change.get(name) is not None
            )
            children = [f'<nd ref="{ref}"/>' for ref in change.get("nodes") or ()]
            children += [
                '<member type="{type}" ref="{ref}" role=""/>'.format(**m)
                for m in change.get("members") or ()
            ]
            children += [
                f"<tag k={quoteattr(key)} v={quoteattr(value)}/>"
                for key, value in change["tags"] or ()
            ]
            start_tag = f'{change["element_type"]}{attrs} version="{len(blocks) + 1}" timestamp="{change["edited_at"]:%FT%TZ}"'
            blocks.append(
                f"<{change['op']}><{start_tag}>{''.join(children)}</{change['element_type']}></{change['op']}>"
            )
        return builders.diff("".join(blocks))

    def downloads(self, area: str, fault: int) -> list[dict]:
        """Build a snapshot and its diffs. Fault 1 truncates the snapshot, 2 truncates a diff, and 3 omits a diff."""
        contents = {
            None: builders.snapshot(self.elements()),
            **{seq: self.diff(seq % 4 * 4) for seq in range(996, 1004)},
        }
        if fault in (1, 2):
            truncated_seq = None if fault == 1 else 1001
            contents[truncated_seq] = contents[truncated_seq][:-9]
        return [
            builders.landed(area, seq, content)
            for seq, content in contents.items()
            if (fault, seq) != (3, 999)
        ]
