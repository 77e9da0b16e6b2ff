"""A pipeline for tuning its last stage only."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame


class FeaturePipeline(Pipeline):
    """A pipeline whose last stage learns from the features that the stages before it make.

    A tuner fits it for many settings on the same rows.  Where settings concern the last stage alone, the feature
    stages learn the same each time, so they are fitted once and their features are kept while models are fitted.
    """

    def fitMultiple(self, dataset: DataFrame, paramMaps: list) -> Iterator[tuple[int, PipelineModel]]:
        *makers, last = self.getStages()
        if any(not last.hasParam(p.name) or p.parent != last.uid for params in paramMaps for p in params):
            return super().fitMultiple(dataset, paramMaps)
        features = Pipeline(stages=makers).fit(dataset)
        made = features.transform(dataset)
        read = {last.getOrDefault(p) for p in last.params if p.name.endswith("Col") and last.isDefined(p)}
        rows = made.select(*[c for c in made.columns if c in read]).persist(StorageLevel.MEMORY_AND_DISK)
        finished = count(1)

        def whole(found: tuple) -> tuple[int, PipelineModel]:
            if next(finished) == len(paramMaps):
                rows.unpersist()
            return found[0], PipelineModel([*features.stages, found[1]])

        # map() may be read by several threads at once, a generator may not.
        return map(whole, last.fitMultiple(rows, paramMaps))
