"""Brute-force expected results for queries with no reference SQL. ``Expected`` methods are named after the queries."""

import json
import math
import re
import string
from collections import Counter, defaultdict
from datetime import datetime
from functools import cached_property
from itertools import combinations, pairwise, product, zip_longest

import pyarrow.parquet as pq

from mapslice import schema
from tests.brute_force import formats, planar
from tests.brute_force.dataset import LINE_TAGS, POINT_TAGS, Dataset
from tests.brute_force.planar import Shape

RULE_LIST_KEYS = (
    "includeByPresence",
    "includeByValue",
    "excludeByPresence",
    "excludeByValue",
)

# Tags that a tagset can filter on (55 per layer), defined independently of the library's own lists.
_FILTERABLE = """
    admin_level aerialway aeroway amenity area barrier bicycle bridge boundary building construction covered culvert
    cutting denomination disused embankment foot generator:source harbour highway historic horse intermittent junction
    landuse leisure lock man_made military motorcar natural office oneway place power power_source public_transport
    railway religion route service shop sport surface toll tourism tower:type tunnel water waterway wetland wood
""".split()
FILTERABLE_ON_POINTS = {*_FILTERABLE, "capital", "poi"}
FILTERABLE_OTHERWISE = {*_FILTERABLE, "ref", "tracktype"}


def parse_rule_lists(body: str) -> list[list] | None:
    try:
        document = json.loads(body)
        lists = [document.get(name, []) for name in RULE_LIST_KEYS]
        terms = [
            *lists[0],
            *lists[2],
            *(
                text
                for rule in lists[1] + lists[3]
                for text in [rule["tagName"]] + rule["values"]
            ),
        ]
    except (ValueError, AttributeError, KeyError, TypeError):
        return None
    is_valid = all(isinstance(entry, list) for entry in lists) and all(
        isinstance(term, str) for term in terms
    )
    return (
        lists
        if is_valid and all(rule["values"] for rule in lists[1] + lists[3])
        else None
    )


def usable_rules(rule_lists: list[list], layer: str) -> list[list]:
    allowed = FILTERABLE_ON_POINTS if layer == "point" else FILTERABLE_OTHERWISE
    return [
        [
            rule
            for rule in rules
            if (rule if isinstance(rule, str) else rule["tagName"]) in allowed
        ]
        for rules in rule_lists
    ]


def _contains(text: str | None, values: list[str]) -> bool:
    def like_to_regex(match: re.Match) -> str:
        return {"%": ".*", "_": "."}.get(match[0], re.escape(match[0][-1]))

    patterns = (
        re.sub(r"\\?.", like_to_regex, f"%{value}%".lower(), flags=re.S)
        for value in values
    )
    return text is not None and any(
        re.fullmatch(pattern, text.lower(), re.S) for pattern in patterns
    )


def matches_rules(rules: list[list], tags: dict, as_documented: bool = False) -> bool:
    absent = (None, "no") if as_documented else (None,)
    included_tag, excluded_tag = (
        any(tags.get(name) not in absent for name in rules[i]) for i in (0, 2)
    )
    included_value, excluded_value = (
        any(_contains(tags.get(r["tagName"]), r["values"]) for r in rules[i])
        for i in (1, 3)
    )
    if not as_documented:
        excluded_value = excluded_value or any(
            rule["tagName"] not in tags for rule in rules[3]
        )
        if rules[0] and rules[1] and included_tag:
            return True
    return (
        (included_tag or included_value or not rules[0] + rules[1])
        and not excluded_tag
        and not excluded_value
    )


def components(points_by_key: dict) -> list[set]:
    """Return the connected components of the keys, where two keys are adjacent if they share a point."""
    keys_by_point = defaultdict(list)
    for key, points in points_by_key.items():
        for point in points:
            keys_by_point[point].append(key)
    groups, unvisited = [], set(points_by_key)
    while unvisited:
        group = [unvisited.pop()]
        for key in group:
            adjacent = {
                other
                for point in points_by_key[key]
                for other in keys_by_point.pop(point, ())
            } & unvisited
            unvisited -= adjacent
            group += adjacent
        groups.append(set(group))
    return groups


def _texts(element: dict) -> tuple:
    members = [
        f"{member['type']}:{member['ref']}:{member['role']}"
        for member in element.get("members") or []
    ]
    return (
        *(
            element.get(name)
            for name in (
                "element_type",
                "id",
                "version",
                "edited_at",
                "uid",
                "lon",
                "lat",
            )
        ),
        ",".join([*map(str, element.get("nodes") or []), *members]),
        "|".join(f"{key}={value}" for key, value in sorted(element["tags"].items())),
    )


def _slugify(name: str) -> str:
    return "".join(
        char for char in name.replace("&", "and") if char not in string.punctuation
    ).replace(" ", "-")


def _lower(text: str | None) -> str | None:
    return text and text.lower()


class LayerRow:
    def __init__(self, layer: str, row: dict):
        self.layer = layer
        self.row = row
        self.shape = Shape.of(row["geom"])
        self.dataset = row["dataset"]
        self.osm_id = row["osm_id"]
        self.name = row["name"]
        self.tags = {
            schema.tag_name(k): v
            for k, v in row.items()
            if v is not None and k not in schema.NON_TAG_COLUMNS
        }
        self.n_vertices = len(self.shape.vertices)
        self.identity = repr(
            (
                layer,
                self.osm_id,
                self.tags,
                row["z_order"],
                row.get("way_area"),
                self.shape.pieces,
            )
        )


class BuiltRow:
    """A feature built from OSM elements, as it appears in an export."""

    def __init__(self, layer: str, osm_id: int, feature):
        rings, columns = [*feature.rings, *feature.holes], (
            POINT_TAGS if layer == "point" else LINE_TAGS
        )
        self.layer = layer
        self.osm_id = osm_id
        self.name = feature.tags.get("name")
        self.tags = {
            key: value for key, value in feature.tags.items() if key in columns
        }
        self.shape = Shape(
            layer, [rings] if layer == "polygon" else [[ring] for ring in rings]
        )
        self.n_vertices = len(feature.vertices)
        if layer == "polygon" and osm_id < 0:
            rings = sorted(sorted(map(sorted, pairwise(ring))) for ring in rings)
        self.identity = repr((layer, osm_id, sorted(self.tags.items()), rings))


class Boundary:
    def __init__(self, row: dict):
        self.id, self.level, self.name, self.country = (
            row[name] for name in ("boundary_id", "area_level", "name", "country")
        )
        parts = [
            (member["kind"], part)
            for member in row["the_geom"] or []
            for part in Shape.of(member).pieces
        ]
        self.shape = Shape(
            "polygon",
            [
                part
                for kind, part in parts
                if kind == "polygon" and planar.ring_area(part[0])
            ],
        )
        self.n_dropped = len(parts) - len(self.shape.pieces)


class Tables:
    """The input tables loaded as Python objects."""

    def __init__(self, data_dir: str):
        self.data_dir, self._belonging = data_dir, {}

    def read(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()

    @cached_property
    def rows(self) -> list[LayerRow]:
        return [
            LayerRow(layer, row)
            for layer in schema.LAYERS
            for row in self.read(f"layer_{layer}s")
        ]

    @cached_property
    def distinct(self) -> list[LayerRow]:
        return list({row.identity: row for row in self.rows}.values())

    def layer(self, layer: str) -> list[LayerRow]:
        return [row for row in self.rows if row.layer == layer]

    @cached_property
    def boundaries(self) -> list[Boundary]:
        return list(map(Boundary, self.read("boundaries")))

    def areas(
        self, level: str, name: str | None = None, country: str | None = None
    ) -> list[Boundary]:
        return [
            b
            for b in self.boundaries
            if b.level == level
            and name in (None, _lower(b.name))
            and country in (None, _lower(b.country))
        ]

    def named_areas(self, level: str) -> dict[tuple, list[Boundary]]:
        groups = defaultdict(list)
        for area in self.areas(level):
            groups[
                _lower(area.country) if level == "province" else "", _lower(area.name)
            ].append(area)
        return {key: group for key, group in groups.items() if None not in key}

    def extracts(
        self, level: str, extension: str
    ) -> dict[tuple[str, str], list[Boundary]]:
        """Map each ``(archive, stem)`` to its boundaries, skipping empty or colliding stems and unsafe folder names."""
        groups = self.named_areas(level)
        stems = {
            key: "_".join(map(_slugify, key if level == "province" else key[1:]))
            for key in groups
        }
        path_counts = Counter((folder, stem) for (folder, _), stem in stems.items())
        return {
            (f"{folder}/{stem}.{extension}.zip".removeprefix("/"), stem): groups[
                folder, name
            ]
            for (folder, name), stem in stems.items()
            if stem
            and path_counts[folder, stem] == 1
            and not re.search(r"[/\\]|^\.\.?$", folder)
        }

    def archives(
        self, datasets, level: str, extension: str
    ) -> dict[str, dict[str, BuiltRow]]:
        """Return the datasets' deduplicated features for each archive at the given area level."""
        built_rows = (
            BuiltRow(*key, feature)
            for dataset in datasets
            for key, feature in dataset.features().items()
        )
        rows = {row.identity: row for row in built_rows}
        return {
            archive: {
                key: row
                for key, row in rows.items()
                if any(planar.belongs_to_area(row.shape, a.shape) for a in areas)
            }
            for (archive, _), areas in self.extracts(level, extension).items()
        }

    def within(self, areas: list[Boundary]) -> set[LayerRow]:
        for area in areas:
            if area.id not in self._belonging:
                self._belonging[area.id] = {
                    row
                    for row in self.distinct
                    if planar.belongs_to_area(row.shape, area.shape)
                }
        return set().union(*(self._belonging[area.id] for area in areas))

    def holding(self, level: str, position) -> list[Boundary]:
        if position is None or None in position:
            return []
        point = Shape("point", [[[position]]])
        return [
            area
            for area in self.areas(level)
            if point.is_near(area.shape) and area.shape.holds(position)
        ]

    @cached_property
    def tagsets(self) -> dict[str, dict | None]:
        parsed = {
            row["tagset"]: parse_rule_lists(row["body"]) for row in self.read("tagsets")
        }
        return {
            name: lists
            and {
                "all": lists,
                **{layer: usable_rules(lists, layer) for layer in schema.LAYERS},
            }
            for name, lists in parsed.items()
        }

    def passed(self, row: LayerRow, as_documented: bool = False) -> list[str]:
        return [
            name
            for name, rules in self.tagsets.items()
            if rules and matches_rules(rules[row.layer], row.tags, as_documented)
        ]

    def datasets(self, changes=(), origin: str = "map") -> dict[str, Dataset]:
        datasets_by_name = defaultdict(Dataset)
        tables = {kind: self.read(f"{origin}_{kind}s") for kind in schema.ELEMENT_TYPES}
        base_rows = [
            {**row, "element_type": kind}
            for kind, rows in tables.items()
            for row in rows
        ]
        for row in (*base_rows, *changes):
            datasets_by_name[row["dataset"]].apply([row])
        return datasets_by_name

    @cached_property
    def before(self) -> dict[str, Dataset]:
        return self.datasets()

    @cached_property
    def after(self) -> dict[str, Dataset]:
        return self.datasets(self.pending)

    @cached_property
    def built(self) -> dict:
        return {
            (name, *key): feature
            for name, dataset in self.before.items()
            for key, feature in dataset.features().items()
        }

    @cached_property
    def pending(self) -> list[dict]:
        cursors = {row["dataset"]: row["last_seq"] for row in self.read("mirror_state")}
        changes = {
            (c["seq"], c["change_no"]): c
            for c in self.read("map_changes")
            if c["seq"] > cursors.get(c["dataset"], math.inf)
        }
        return [changes[key] for key in sorted(changes)]

    @cached_property
    def files(self) -> list[dict]:
        def parse_file(file: dict) -> dict:
            if file["path"] == file["area"] + "-latest.osm.pbf":
                return {
                    "kind": "snapshot",
                    "seq": None,
                    "elements": formats.read_snapshot(file["content"]),
                }
            if match := re.fullmatch(
                re.escape(file["area"]) + r"-updates/(\d{3})/(\d{3})/(\d{3})\.osc\.gz",
                file["path"],
            ):
                return {
                    "kind": "diff",
                    "seq": int("".join(match.groups())),
                    "elements": formats.read_diff(file["content"]),
                }
            return {"kind": "other", "seq": None, "elements": None}

        return [{**file, **parse_file(file)} for file in self.read("landed_files")]

    def readable(self, kind: str) -> list[dict]:
        return [
            file
            for file in self.files
            if file["kind"] == kind and file["elements"] is not None
        ]

    def snapshots(self):
        """Yield each snapshot file with its dataset name and initial cursor."""
        pages = [
            page
            for page in self.read("feed_pages")
            if re.search(r"/\d{3}/\d{3}/$", page["url"])
        ]
        for file in (file for file in self.files if file["kind"] == "snapshot"):
            listed_seqs = [
                int(page["url"][-8:].replace("/", "") + seq_suffix)
                for page in pages
                if page["area"] == file["area"]
                and page["fetched_at"] <= file["fetched_at"]
                for seq_suffix in re.findall(
                    r"""(?i:href)=["'](\d{3})\.osc\.gz["']""", page["html"] or ""
                )
            ]
            yield file, re.sub("[/-]", "_", file["area"]), max(
                listed_seqs, default=None
            )

    def synced(self, cutoffs=(datetime.max,)):
        """Yield ``(run_no, imported, dataset, report row)`` per area and run, using files fetched before its cutoff."""
        for file, name, cursor in self.snapshots():
            dataset, since_cleanup = None, 0
            for run_no, cutoff in enumerate(cutoffs, 1):
                area_files = (
                    f
                    for f in self.files
                    if f["area"] == file["area"] and f["elements"] is not None
                )
                fetched = {
                    f["seq"]: f["elements"]
                    for f in area_files
                    if f["fetched_at"].replace(tzinfo=None) < cutoff
                }
                if None not in fetched or cursor is None:
                    continue
                imported = dataset is None
                dataset = dataset or Dataset(file["elements"])
                n_applied = 0
                while cursor + 1 in fetched:
                    cursor = cursor + 1
                    n_applied = n_applied + 1
                    since_cleanup = since_cleanup + 1
                    dataset.apply(fetched[cursor])
                if cleaned := since_cleanup >= 5:
                    dataset.prune()
                    since_cleanup = 0
                row = (
                    file["area"],
                    name,
                    n_applied,
                    cursor,
                    cleaned,
                    since_cleanup,
                    *dataset.counts(),
                )
                yield run_no, imported, dataset, row


class Expected:
    def __init__(self, data_dir: str):
        self.tables = Tables(data_dir)

    def read_snapshot(self):
        return [
            (file["area"], *_texts(row))
            for file in self.tables.readable("snapshot")
            for row in file["elements"]
        ]

    def read_diff_files(self):
        diffs = self.tables.readable("diff")
        return [
            (file["area"], file["seq"], row["op"], *_texts(row))
            for file in diffs
            for row in file["elements"]
        ]

    def check_landed_files(self):
        for file in self.tables.files:
            readable = None if file["kind"] == "other" else file["elements"] is not None
            count = len(file["elements"]) if readable else None
            yield file["path"], file["area"], file["kind"], file["seq"], len(
                file["content"]
            ), readable, count

    def stream_diff_files(self):
        for file in self.tables.readable("diff"):
            ops = Counter(row["op"] for row in file["elements"])
            last_edit = max(
                (row["edited_at"] for row in file["elements"]), default=None
            )
            yield file["area"], file["seq"], ops["create"], ops["modify"], ops[
                "delete"
            ], last_edit

    def import_snapshot(self):
        for file, name, cursor in self.tables.snapshots():
            status = (
                "unreadable"
                if file["elements"] is None
                else "no_cursor" if cursor is None else "imported"
            )
            yield (
                file["area"],
                name,
                status,
                cursor,
                *(
                    Dataset(file["elements"]).counts()
                    if status == "imported"
                    else [None] * 7
                ),
            )

    def sync_mirror(self):
        return [row for *_, row in self.tables.synced()]

    def resume_sync_mirror(self):
        runs = self.tables.synced((datetime(2021, 3, 10), datetime.max))
        return [
            (run_no, *row[:2], imported, *row[2:]) for run_no, imported, _, row in runs
        ]

    def sync_and_export_countries(self):
        archives = self.tables.archives(
            (dataset for _, _, dataset, _ in self.tables.synced()), "country", "sqlite"
        )
        return [
            (archive, *record)
            for archive, rows in archives.items()
            for record in self._exported(rows.values())
        ]

    def refresh_extracts(self):
        states = self.tables.before, self.tables.after
        before, after = (
            self.tables.archives(datasets.values(), "province", "shp")
            for datasets in states
        )
        for archive, layer in product(before, schema.LAYERS):
            old, new = (
                {key for key, row in rows[archive].items() if row.layer == layer}
                for rows in (before, after)
            )
            rewritten = before[archive].keys() != after[archive].keys()
            yield archive, layer, len(old), len(new), len(new - old), len(
                old - new
            ), rewritten

    def update_mirror(self):
        datasets = self.tables.datasets(self.tables.pending)
        for state in self.tables.read("mirror_state"):
            name = state["dataset"]
            applied_seqs = {
                change["seq"]
                for change in self.tables.pending
                if change["dataset"] == name
            }
            since_cleanup = (state["since_cleanup"] or 0) + len(applied_seqs)
            if cleaned := since_cleanup >= 5:
                datasets[name].prune()
            cursor = max(applied_seqs, default=state["last_seq"])
            yield name, len(applied_seqs), cursor, cleaned, (
                0 if cleaned else since_cleanup
            ), *datasets[name].counts()

    def refresh_features(self):
        for name, dataset in self.tables.after.items():
            dirty = {
                (change["element_type"], change["id"])
                for change in self.tables.pending
                if change["dataset"] == name
            }
            dirty |= {
                ("way", way_id)
                for way_id, way in dataset.ways.items()
                if any(("node", n) in dirty for n in way["nodes"])
            }
            for relation_id, relation in dataset.relations.items():
                if any(
                    member["type"] == "way" and ("way", member["ref"]) in dirty
                    for member in relation["members"]
                ):
                    dirty.add(("relation", relation_id))
            old = {key[1:] for key in self.tables.built if key[0] == name}
            new = dataset.features()
            for layer, osm_id in old | new.keys():
                if (
                    "node" if layer == "point" else "way" if osm_id > 0 else "relation",
                    abs(osm_id),
                ) not in dirty:
                    continue
                if feature := new.get((layer, osm_id)):
                    outcome = "rebuilt" if (layer, osm_id) in old else "added"
                    min_xy = map(min, zip(*feature.vertices))
                    yield name, layer, osm_id, outcome, feature.tags.get("name"), len(
                        feature.vertices
                    ), *min_xy
                else:
                    yield name, layer, osm_id, "removed", None, None, None, None

    def build_relation_areas(self):
        for (dataset, layer, osm_id), f in self.tables.built.items():
            if layer == "polygon" and osm_id < 0:
                area = sum(map(planar.mercator_area, f.rings)) - sum(
                    map(planar.mercator_area, f.holes)
                )
                yield dataset, osm_id, f.tags.get("name"), len(f.rings), len(
                    f.holes
                ), len(f.vertices), area

    def build_relation_lines(self):
        for (dataset, layer, osm_id), f in self.tables.built.items():
            if layer == "line" and osm_id < 0:
                length = sum(
                    math.dist(*segment)
                    for linestring in f.rings
                    for segment in pairwise(linestring)
                )
                yield dataset, osm_id, f.tags["type"], len(f.rings), len(
                    f.vertices
                ), *f.vertices[0], length

    def build_roads(self):
        for (dataset, layer, osm_id), f in self.tables.built.items():
            if layer == "line" and f.is_road:
                level = (
                    int(f.tags["layer"])
                    if re.fullmatch("[-+]?[0-9]{1,8}", f.tags.get("layer", ""))
                    else 0
                )
                level += (f.tags.get("bridge") == "yes") - (
                    f.tags.get("tunnel") == "yes"
                )
                z_order = f.rank + 10 * level + 5 * ("railway" in f.tags)
                yield dataset, osm_id, f.tags.get("highway"), f.tags.get(
                    "railway"
                ), f.rank, z_order, len(f.vertices)

    def audit_way_geometry(self):
        for name, dataset in self.tables.before.items():
            for way_id, way in dataset.ways.items():
                refs, path = way["nodes"], dataset.path(dataset.found_nodes(way_id))
                problems = {
                    "too_short": len(path) < 2,
                    "ring_opened": len(refs) >= 4
                    and refs[0] == refs[-1]
                    and refs[0] not in dataset.nodes,
                    "doubled_vertex": any(a == b for a, b in pairwise(path)),
                    "self_crossing": len(path) >= 4
                    and path[0] == path[-1]
                    and planar.crosses_itself(path),
                }
                yield from (
                    (name, way_id, problem, len(path))
                    for problem, detected in problems.items()
                    if detected
                )

    def road_network_components(self):
        for name, dataset in self.tables.before.items():
            nodes_by_road = {
                way_id: node_ids
                for way_id, way in dataset.ways.items()
                if "highway" in way["tags"]
                and (node_ids := dataset.found_nodes(way_id))
            }
            for component in components(nodes_by_road):
                n_nodes = len(
                    {
                        node_id
                        for way_id in component
                        for node_id in nodes_by_road[way_id]
                    }
                )
                yield from (
                    (name, way_id, min(component), len(component), n_nodes)
                    for way_id in component
                )

    def river_systems(self):
        points, names = defaultdict(set), defaultdict(set)
        for row in self.tables.layer("line"):
            if "waterway" in row.tags and row.osm_id is not None:
                points[row.osm_id].update(row.shape.vertices)
                names[row.osm_id] |= {row.name} - {None}
        for component in components(points):
            name_counts = Counter(
                name for osm_id in component for name in names[osm_id]
            )
            name = min(
                name_counts, key=lambda name: (-name_counts[name], name), default=None
            )
            yield from (
                (osm_id, min(component), len(component), name) for osm_id in component
            )

    def cut_country_elements(self):
        shapes = [area.shape for area in self.tables.areas("country", "olm darra")]
        for name, dataset in self.tables.before.items():
            inside = {
                node
                for node in dataset.nodes
                if any(shape.holds(dataset.position(node)) for shape in shapes)
            }
            way_ids = {
                way_id
                for way_id, way in dataset.ways.items()
                if inside.intersection(way["nodes"])
            }
            outside_refs = {
                node for way_id in way_ids for node in dataset.found_nodes(way_id)
            } - inside
            selected = {"node": inside, "way": way_ids, "relation": ()}
            parent_ids = [
                rel_id
                for rel_id, row in dataset.relations.items()
                if any(m["ref"] in selected[m["type"]] for m in row["members"])
            ]
            for kind, osm_ids, reason in (
                ("node", inside, "inside"),
                ("way", way_ids, "has_node"),
                ("node", outside_refs, "completes_way"),
                ("relation", parent_ids, "has_member"),
            ):
                yield from (
                    (
                        name,
                        kind,
                        osm_id,
                        dataset.tables[kind][osm_id]["version"],
                        reason,
                    )
                    for osm_id in osm_ids
                )

    def changed_provinces(self):
        new_positions = defaultdict(set)
        changes_by_area = defaultdict(list)
        for change in self.tables.pending:
            if change["element_type"] == "node":
                new_positions[change["dataset"], change["id"]].add(
                    (change["lon"], change["lat"])
                )
        for change in (
            change
            for change in self.tables.pending
            if change["element_type"] != "relation"
        ):
            dataset, node_ids = self.tables.before[change["dataset"]], [change["id"]]
            if change["element_type"] == "way":
                node_ids = (change["nodes"] or []) + dataset.ways.get(
                    change["id"], {"nodes": []}
                )["nodes"]
            positions = {
                pos
                for n in node_ids
                for pos in (dataset.position(n), *new_positions[change["dataset"], n])
            }
            for area in {
                area
                for pos in positions
                for area in self.tables.holding("province", pos)
            }:
                changes_by_area[area].append(change)
        for area, changes in changes_by_area.items():
            counts = Counter(change["element_type"] for change in changes)
            yield area.id, area.name, area.country, counts["node"], counts["way"], max(
                c["edited_at"] for c in changes
            )

    def stream_changes_by_province(self):
        daily_changes = defaultdict(list)
        for change in (
            change
            for change in self.tables.read("map_changes")
            if change["element_type"] == "node"
        ):
            for area in self.tables.holding("province", (change["lon"], change["lat"])):
                daily_changes[area.id, change["edited_at"].date()].append(change)
        for key, changes in daily_changes.items():
            edits = {(c["id"], c["version"]) for c in changes}
            created = {(c["id"], c["version"]) for c in changes if c["op"] == "create"}
            yield *key, len(edits), len(created), len(
                {c["uid"] for c in changes} - {None}
            )

    def stream_country_points(self):
        for name, dataset in self.tables.after.items():
            for node_id, node in dataset.nodes.items():
                for area in (
                    self.tables.holding("country", dataset.position(node_id))
                    if POINT_TAGS & node["tags"].keys()
                    else ()
                ):
                    yield area.id, name, node_id, node["version"], node["lon"], node[
                        "lat"
                    ], node["tags"].get("name")

    def apply_tagsets(self):
        return [
            (name, row.dataset, row.layer, row.osm_id)
            for row in self.tables.rows
            for name in self.tables.passed(row)
        ]

    def apply_tagsets_as_documented(self):
        rows = self.tables.rows
        return [
            (name, row.dataset, row.layer, row.osm_id)
            for row in rows
            for name in self.tables.passed(row, True)
        ]

    def check_tagsets(self):
        match_counts = Counter(
            (name, layer) for name, _, layer, _ in self.apply_tagsets()
        )
        for name, rules in self.tables.tagsets.items():
            for layer in schema.LAYERS:
                if not rules:
                    yield name, layer, False, None, None, None, None, None
                    continue
                n_used = sum(map(len, rules[layer]))
                includes_dropped = any(rules["all"][:2]) and not any(rules[layer][:2])
                n_skipped = sum(map(len, rules["all"])) - n_used
                yield name, layer, True, n_used, n_skipped, includes_dropped, len(
                    self.tables.layer(layer)
                ), match_counts[name, layer]

    def count_rule_matches(self):
        for name, rules in self.tables.tagsets.items():
            flat_rules = (
                [
                    (list_index, rule)
                    for list_index in range(4)
                    for rule in rules["all"][list_index]
                ]
                if rules
                else []
            )
            for (rule_no, (list_index, rule)), layer in product(
                enumerate(flat_rules, 1), schema.LAYERS
            ):
                tag, values = (
                    (rule["tagName"], rule["values"])
                    if list_index % 2
                    else (rule, [""])
                )
                column = [row.tags.get(tag) for row in self.tables.layer(layer)]
                counts = sum(_contains(text, values) for text in column), (
                    column.count(None) if list_index == 3 else 0
                )
                if rule in rules[layer][list_index] and any(counts):
                    yield name, rule_no, RULE_LIST_KEYS[list_index], tag, layer, *counts

    def tag_value_matrix(self):
        rows = [row for row in self.tables.layer("line") if row.osm_id is not None]
        counts = Counter(
            (row.dataset, *tag) for row in rows for tag in row.tags.items()
        )
        frequent = sorted(
            {(tag, value) for (_, tag, value), count in counts.items() if count >= 10}
        )
        columns = [
            [value for tag, value in frequent if tag == name]
            for name in schema.profiled_tags("line")
        ]
        return [
            (row_no, *values) for row_no, values in enumerate(zip_longest(*columns), 1)
        ]

    def way_area(self):
        for row in self.tables.layer("polygon"):
            areas = [list(map(planar.mercator_area, part)) for part in row.shape.pieces]
            yield row.dataset, row.osm_id, row.row["way_area"], sum(
                shell - sum(holes) for shell, *holes in areas
            )

    def read_boundaries(self):
        for area in self.tables.boundaries:
            parts, bbox = area.shape.pieces, (
                area.shape.box if area.shape.pieces else [None] * 4
            )
            counts = (
                len(parts),
                area.n_dropped,
                sum(len(part) - 1 for part in parts),
                len(area.shape.vertices),
            )
            yield area.id, area.level, area.name, area.country, *counts, *bbox

    def boundary_contacts(self):
        for a, b in combinations(
            sorted(self.tables.boundaries, key=lambda area: area.id), 2
        ):
            if a.level == b.level and planar.meets(a.shape, b.shape):
                yield a.level, a.id, b.id, (
                    "overlaps" if planar.shares_area(a.shape, b.shape) else "touches"
                )

    def _meeting(self, layer: str, level: str):
        areas = self.tables.areas(level)
        return (
            (row, area)
            for row in self.tables.layer(layer)
            for area in areas
            if planar.meets(row.shape, area.shape)
        )

    def join_points(self):
        for row, area in self._meeting("point", "province"):
            yield area.id, row.dataset, row.osm_id, area.shape.on_outline(
                row.shape.vertices[0]
            )

    def join_lines(self):
        for row, area in self._meeting("line", "country"):
            yield area.id, row.dataset, row.osm_id, row.n_vertices, sum(
                map(area.shape.holds, row.shape.vertices)
            )

    def join_polygons(self):
        for row, area in self._meeting("polygon", "province"):
            yield area.id, row.dataset, row.osm_id, not planar.shares_area(
                row.shape, area.shape
            )

    def _buffered(self, radius: float, search_degrees: float, on_sphere: bool):
        min_dist = {}
        for area in self.tables.areas("province"):
            for row in self.tables.rows:
                dist = planar.distance(row.shape, area.shape, search_degrees, on_sphere)
                if row.osm_id is not None and (
                    dist < radius or (dist == radius and row.layer != "polygon")
                ):
                    min_dist[area.id, row.layer, row.osm_id] = min(
                        dist, min_dist.get((area.id, row.layer, row.osm_id), dist)
                    )
        return [(*key, dist) for key, dist in min_dist.items()]

    def join_buffered(self):
        return self._buffered(0.1, 0.11, on_sphere=False)

    def join_buffered_metres(self):
        return self._buffered(5000, 0.11, on_sphere=True)

    def unassigned_features(self):
        countries = [
            area for area in self.tables.areas("country") if area.name is not None
        ]
        assigned = {row.identity for row in self.tables.within(countries)}
        return [
            (row.dataset, row.layer, row.osm_id, row.name)
            for row in self.tables.rows
            if row.identity not in assigned
        ]

    def top_tags_by_country(self):
        for (_, name), areas in self.tables.named_areas("country").items():
            for layer in schema.LAYERS:
                rows = [
                    row
                    for row in self.tables.within(areas)
                    if row.layer == layer and row.osm_id is not None
                ]
                counts = Counter(
                    tag
                    for row in rows
                    for tag in row.tags.items()
                    if tag[0] not in schema.UNPROFILED_TAGS
                )
                for rank, tag in enumerate(
                    sorted(counts, key=lambda tag: (-counts[tag], tag))[:20], 1
                ):
                    yield name, layer, rank, *tag, counts[tag]

    def tagset_counts_by_province(self):
        vertex_counts = defaultdict(list)
        for area in self.tables.areas("province"):
            for row in self.tables.within([area]):
                for name in self.tables.passed(row):
                    vertex_counts[area.id, name, row.layer].append(row.n_vertices)
        return [
            (*key, len(counts), sum(counts)) for key, counts in vertex_counts.items()
        ]

    def waterway_kinds_by_country(self):
        kinds = dict.fromkeys(["river", "stream", "wadi"], "natural") | dict.fromkeys(
            ["canal", "ditch", "drain"], "artificial"
        )
        has_name = defaultdict(list)
        for (_, name), areas in self.tables.named_areas("country").items():
            for row in self.tables.within(areas):
                waterway, intermittent = (
                    row.tags.get(tag, "no").strip(" ").lower()
                    for tag in ("waterway", "intermittent")
                )
                if row.layer == "line" and waterway != "no":
                    has_name[
                        name, kinds.get(waterway, "other"), intermittent != "no"
                    ].append(row.name is not None)
        return [(*key, len(flags), sum(flags)) for key, flags in has_name.items()]

    def road_length_by_province(self):
        roads = [
            row
            for row in self.tables.distinct
            if row.layer == "line" and "highway" in row.tags
        ]
        for area in self.tables.areas("province"):
            metres = Counter()
            for row in (row for row in roads if planar.meets(row.shape, area.shape)):
                for edge in row.shape.edges_near(*area.shape.box):
                    metres[row.tags["highway"]] += float(
                        planar.great_circle(*edge[:4])
                    ) * planar.fraction_inside(edge, area.shape)
            yield from (
                (area.id, kind, area.name, area.country, total / 1000)
                for kind, total in metres.items()
                if total >= 1
            )

    def true_landuse_cover(self) -> dict[tuple, float]:
        shapes_by_landuse = defaultdict(list)
        coverage = Counter()
        for row in self.tables.distinct:
            if row.layer == "polygon" and "landuse" in row.tags:
                shapes_by_landuse[row.tags["landuse"].strip(" ").lower()].append(
                    row.shape
                )
        for landuse, shapes in shapes_by_landuse.items():
            for cluster in components(
                {shape: list(filter(shape.is_near, shapes)) for shape in shapes}
            ):
                west = min(shape.box[0] for shape in cluster)
                east = max(shape.box[2] for shape in cluster)
                for area in (
                    area
                    for area in self.tables.areas("province")
                    if any(map(area.shape.is_near, cluster))
                ):
                    trapezoids = planar.iter_trapezoids(
                        [*cluster, area.shape], west, east
                    )
                    coverage[area.id, landuse] += sum(
                        size for size, inside in trapezoids if {len(cluster)} < inside
                    )
        return dict(+coverage)

    def polygon_nesting(self):
        rows = [
            row
            for row in self.tables.layer("polygon")
            if row.osm_id is not None and row.row["way_area"] is not None
        ]
        ancestors = {(row.dataset, row.osm_id): [] for row in rows}
        for inner, outer in combinations(
            sorted(rows, key=lambda row: row.row["way_area"]), 2
        ):
            if (
                inner.shape.is_near(outer.shape)
                and inner.dataset == outer.dataset
                and inner.osm_id != outer.osm_id
            ):
                if outer.row["way_area"] > inner.row["way_area"] and planar.covers(
                    outer.shape, inner.shape
                ):
                    ancestors[inner.dataset, inner.osm_id].append(
                        (outer.row["way_area"], outer.osm_id)
                    )
        return [
            (
                *key,
                len({osm_id for _, osm_id in outers}),
                min(outers)[1] if outers else None,
            )
            for key, outers in ancestors.items()
        ]

    def places_near_main_roads(self):
        road_classes = ["motorway", "trunk", "primary", "secondary", "tertiary"]
        roads = [
            row
            for row in self.tables.layer("line")
            if row.osm_id is not None
            and _contains(row.tags.get("highway"), road_classes)
        ]
        distances = defaultdict(list)
        for place in self.tables.layer("point"):
            if "place" in place.tags and place.osm_id is not None:
                distances[place.osm_id] += [
                    (planar.distance(place.shape, r.shape, 0.51), r.osm_id)
                    for r in roads
                ]
        for place, candidates in distances.items():
            min_dist = min(
                (dist for dist, _ in candidates if dist <= 0.5), default=None
            )
            yield place, (
                None
                if min_dist is None
                else min(road for dist, road in candidates if dist <= min_dist + 1e-12)
            ), min_dist

    @staticmethod
    def _exported(rows):
        return [
            (row.layer, row.osm_id, row.name, len(row.tags), row.n_vertices)
            for row in rows
        ]

    def export_country(self):
        return self._exported(
            self.tables.within(self.tables.areas("country", "olm darra"))
        )

    def export_province(self):
        return self._exported(
            self.tables.within(
                self.tables.areas("province", "high marches", "olm darra")
            )
        )

    def export_region(self):
        return self._exported(
            self.tables.within(self.tables.areas("region", "lakes & uplands"))
        )

    def export_buffered_country(self):
        def is_within_buffer(row: LayerRow) -> bool:
            dists = [
                planar.distance(row.shape, area.shape, 0.26)
                for area in self.tables.areas("country", "olm darra")
            ]
            return any(
                dist < 0.25 or (dist == 0.25 and row.layer != "polygon")
                for dist in dists
            )

        return self._exported(filter(is_within_buffer, self.tables.distinct))

    def export_whole_datasets(self):
        rows = {
            row.identity: row
            for row in self.tables.rows
            if row.dataset in ("velmara", "east_orvanta")
        }.values()
        return self._exported(
            row
            for row in rows
            if row.osm_id is not None and "rural_water" in self.tables.passed(row)
        )

    def export_main_roads(self):
        for row in self.tables.within(self.tables.areas("country", "olm darra")):
            highway = row.tags.get("highway")
            disused = row.tags.get("disused")
            is_excluded = _contains(
                highway, ["cycleway", "bridleway", "footway", "pedestrian", "dummy"]
            )
            if _contains(
                highway, ["motorway", "trunk", "primary", "secondary", "tertiary"]
            ):
                if (
                    not is_excluded
                    and "railway" not in row.tags
                    and not _contains(disused, ["yes"])
                ):
                    yield (
                        row.layer,
                        row.osm_id,
                        highway,
                        row.name,
                        row.tags.get("surface"),
                        row.n_vertices,
                        disused is not None,
                    )

    def export_combined_layers(self):
        areas = self.tables.areas("province", "high marches", "olm darra")
        for row in self.tables.distinct:
            if any(planar.meets(row.shape, area.shape) for area in areas):
                values = map(
                    row.row.get,
                    (
                        "osm_id",
                        "name",
                        "capital",
                        "ele",
                        "tracktype",
                        "z_order",
                        "way_area",
                    ),
                )
                yield row.layer, *values, len(row.shape.pieces), row.n_vertices

    def _batch(self, level: str, extension: str, tagset: str | None = None):
        for (archive, stem), areas in self.tables.extracts(level, extension).items():
            rows = [
                row
                for row in self.tables.within(areas)
                if not tagset or tagset in self.tables.passed(row)
            ]
            for layer in schema.LAYERS:
                layer_rows = [row for row in rows if row.layer == layer]
                counts = (
                    len(layer_rows),
                    len({r.osm_id for r in layer_rows} - {None}),
                    sum(r.n_vertices for r in layer_rows),
                )
                yield archive, layer, f"{stem}_{layer}s.{extension}", *counts

    def batch_export_countries(self):
        return self._batch("country", "sqlite")

    def batch_export_provinces(self):
        return self._batch("province", "shp")

    def batch_export_regions(self):
        return self._batch("region", "sqlite", "farm_land")
