-- The mart over the first delivery.
WITH first AS (SELECT min(load_ts) AS load_ts FROM extract_records),
raw_applicants AS (FROM ${landed_applicants} SEMI JOIN first USING (load_ts)),
raw_courses AS (FROM ${landed_courses} SEMI JOIN first USING (load_ts)),
raw_qualifications AS (FROM ${landed_qualifications} SEMI JOIN first USING (load_ts)),
raw_preferences AS (FROM ${landed_preferences} SEMI JOIN first USING (load_ts))
FROM ${stream_accepted_offers}
