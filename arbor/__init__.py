"""arbor: hierarchical entity data to flat tables and search documents, on Spark.

Records linked by parent ids (mixed in one table, landed as JSON Lines,
streamed as change messages, or one table per type) are split by type,
joined to their ancestors, rolled up into per-root counts, histograms, value
sets and nested lists, and written as JSON Lines or bulk loads for a search
index. All work is expressed with the DataFrame API and planned by Spark.
"""

from arbor.model import STUDY_MODEL, EntityType, Links, Model

__all__ = ["EntityType", "Links", "Model", "STUDY_MODEL"]
