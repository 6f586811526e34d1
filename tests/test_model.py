import pytest

from arbor.model import STUDY_MODEL, Model


def test_branching_model_paths():
    m = Model.tree({"study": None, "fund": "study", "patient": "study", "sample": "patient",
                    "tissue": "sample"})
    leaves = [t for t in m.names if not m.children_of(t)]
    paths = sorted(tuple(reversed((leaf,) + m.ancestors_of(leaf))) for leaf in leaves)
    assert paths == [("study", "fund"), ("study", "patient", "sample", "tissue")]


def test_path_to_ancestor():
    m = Model.tree({"study": None, "patient": "study", "sample": "patient", "tissue": "sample"})
    assert m.path_to_ancestor("patient", "study") == ("study",)
    assert m.path_to_ancestor("tissue", "study") == ("sample", "patient", "study")
    assert m.path_to_ancestor("sample", "sample") == ()
    with pytest.raises(ValueError):
        m.path_to_ancestor("patient", "tissue")


@pytest.mark.parametrize("edges", [
    {"a": None, "b": "a", "c": "zzz"},          # unknown parent
    {"a": None, "b": None},                      # two roots
    {"a": None, "b": "c", "c": "b"},             # detached cycle
])
def test_invalid_models(edges):
    with pytest.raises(ValueError):
        Model.tree(edges)


def test_prefix_clash_is_rejected():
    with pytest.raises(ValueError):
        Model.tree({"a": None, "a_b": "a"}, {"a": ("b_c",), "a_b": ("c",)})


def test_study_model_shape():
    assert STUDY_MODEL.root == "study"
    assert STUDY_MODEL.children_of("study") == ("fund", "patient")
    assert STUDY_MODEL.columns_of("sample") == ("_parent", "_id", "_table", "organ", "type")
