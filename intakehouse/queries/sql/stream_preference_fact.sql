-- Streaming the log gives the same fact as rebuilding from it.
FROM ${rebuild_preference_fact}
