"""Text corpus preparation for language-model training: filter, deduplicate, count, pack, shard."""

from fleetloom.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
