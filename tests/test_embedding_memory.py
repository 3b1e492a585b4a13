"""New vectors leave a task a few at a time, however many items reach it at once."""

import pandas as pd

from indicus.models import HashingEmbedder
from indicus.operators import embeddings as E


class Items:
    """Stands in for a DataFrame and returns the function that would run in its tasks."""

    def select(self, *columns):
        return self

    def mapInPandas(self, run, schema):
        return run


def test_vectors_do_not_pile_up_in_a_task():
    items = pd.DataFrame({"ref_type": "report_chunk", "ref_id": [f"c{i}" for i in range(1003)], "text": "rice"})
    frames = list(E.embed_items(Items(), HashingEmbedder(dim=8))(iter([items])))
    assert max(map(len, frames)) <= 300
    assert pd.concat(frames)["ref_id"].tolist() == items["ref_id"].tolist()
