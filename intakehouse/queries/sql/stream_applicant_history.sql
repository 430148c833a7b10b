-- Streaming the loads gives the same history as replaying them.
FROM ${replay_applicant_history}
