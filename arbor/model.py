"""The entity model: a single-rooted tree of entity types.

A model names each type, its parent type and the fields that belong to it.
Records of every type share three link columns: an id that is unique only
within its type, the parent's id, and a type tag. Operators take a model as
an ordinary argument; nothing here touches data.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class EntityType:
    """One node of the model: a type, its parent type and its own fields.

    ``id_field`` and ``parent_field`` name this type's link columns when they
    differ from the model-wide ones (for example ``_parentId``).
    """

    name: str
    parent: str | None = None
    fields: tuple[str, ...] = ()
    id_field: str | None = None
    parent_field: str | None = None


@dataclass(frozen=True)
class Links:
    """Names of the link columns shared by all records."""

    id: str = "_id"
    parent: str = "_parent"
    tag: str = "_table"


@dataclass(frozen=True)
class Model:
    """A checked tree of entity types.

    Construction rejects repeated type names, parents that are not in the
    model, more than one root, cycles and column-name clashes between
    prefixed names (``a`` + ``b_c`` against ``a_b`` + ``c``).
    """

    types: tuple[EntityType, ...]
    links: Links = field(default_factory=Links)

    def __post_init__(self) -> None:
        names = [t.name for t in self.types]
        seen: set[str] = set()
        for n in names:
            if n in seen:
                raise ValueError(f"type {n!r} is declared twice")
            seen.add(n)
        roots = [t.name for t in self.types if t.parent is None]
        if len(roots) != 1:
            raise ValueError(f"a model needs exactly one root type, found {roots}")
        for t in self.types:
            if t.parent is not None and t.parent not in seen:
                raise ValueError(f"type {t.name!r} has unknown parent {t.parent!r}")
        for t in self.types:
            steps, cur = 0, t
            while cur.parent is not None:
                cur = self.type(cur.parent)
                steps += 1
                if steps > len(self.types):
                    raise ValueError(f"type {t.name!r} is part of a cycle")
        prefixed: dict[str, str] = {}
        for t in self.types:
            for c in self.columns_of(t.name):
                key = prefixed_name(t.name, c).lower()
                owner = prefixed.get(key)
                if owner is not None and owner != t.name:
                    raise ValueError(
                        f"column {prefixed_name(t.name, c)!r} of {t.name!r} clashes with one of {owner!r}"
                    )
                prefixed[key] = t.name

    @staticmethod
    def tree(edges: dict[str, str | None], fields: dict[str, tuple[str, ...]] | None = None,
             links: Links | None = None) -> "Model":
        """Build a model from ``{type: parent_type}`` and ``{type: fields}``."""
        fields = fields or {}
        types = tuple(EntityType(n, p, tuple(fields.get(n, ()))) for n, p in edges.items())
        return Model(types, links or Links())

    @staticmethod
    def from_nodes(nodes: list[dict], links: Links | None = None) -> "Model":
        """Build a model from ``[{name, children, idField, parentIdField, fields}]``.

        Repeated names, unknown children and a type listed under two parents
        are errors, as are the checks of the constructor.
        """
        names = [n["name"] for n in nodes]
        if len(set(names)) != len(names):
            raise ValueError(f"repeated type names in {names}")
        parent: dict[str, str] = {}
        for n in nodes:
            for child in n.get("children", []):
                if child not in names:
                    raise ValueError(f"{n['name']!r} names unknown child {child!r}")
                if child in parent:
                    raise ValueError(f"{child!r} has two parents")
                parent[child] = n["name"]
        types = tuple(EntityType(n["name"], parent.get(n["name"]), tuple(n.get("fields", ())),
                                 n.get("idField"), n.get("parentIdField")) for n in nodes)
        return Model(types, links or Links())

    def link_fields(self, name: str) -> tuple[str, str]:
        """The id and parent-id columns records of ``name`` carry."""
        t = self.type(name)
        return t.id_field or self.links.id, t.parent_field or self.links.parent

    # --- lookups -----------------------------------------------------------
    def type(self, name: str) -> EntityType:
        for t in self.types:
            if t.name == name:
                return t
        raise ValueError(f"type {name!r} is not in the model")

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(t.name for t in self.types)

    @property
    def root(self) -> str:
        return next(t.name for t in self.types if t.parent is None)

    def parent_of(self, name: str) -> str | None:
        return self.type(name).parent

    def children_of(self, name: str) -> tuple[str, ...]:
        self.type(name)
        return tuple(t.name for t in self.types if t.parent == name)

    def fields_of(self, name: str) -> tuple[str, ...]:
        return self.type(name).fields

    def columns_of(self, name: str) -> tuple[str, ...]:
        """Link columns (parent id, id, tag) then the type's fields."""
        ln = self.links
        return (ln.parent, ln.id, ln.tag) + tuple(
            f for f in self.fields_of(name) if f not in (ln.parent, ln.id, ln.tag)
        )

    def ancestors_of(self, name: str) -> tuple[str, ...]:
        """Ancestor types, nearest first, ending with the root."""
        out = []
        cur = self.parent_of(name)
        while cur is not None:
            out.append(cur)
            cur = self.parent_of(cur)
        return tuple(out)

    def path_to_ancestor(self, descendant: str, ancestor: str) -> tuple[str, ...]:
        """Types stepped through from ``descendant`` up to ``ancestor``.

        The path excludes the start and includes the target; it is empty for
        equal types and an error when ``ancestor`` is not above ``descendant``.
        """
        self.type(ancestor)
        if descendant == ancestor:
            return ()
        chain = self.ancestors_of(descendant)
        if ancestor not in chain:
            raise ValueError(f"{ancestor!r} is not an ancestor of {descendant!r}")
        return chain[: chain.index(ancestor) + 1]

    def is_descendant(self, successor: str, root: str) -> bool:
        return successor != root and root in self.ancestors_of(successor)


def prefixed_name(type_name: str, column: str) -> str:
    """``<type>_<column>``; the id column ``_id`` becomes ``<type>__id``."""
    return f"{type_name}_{column}"


# The study hierarchy of the search use case: study → {fund, patient → sample → tissue}.
STUDY_MODEL = Model.tree(
    {"study": None, "fund": "study", "patient": "study", "sample": "patient", "tissue": "sample"},
    {
        "study": ("country", "title", "type"),
        "fund": ("amount", "country"),
        "patient": ("age", "sex"),
        "sample": ("organ", "type"),
        "tissue": ("type",),
    },
)
