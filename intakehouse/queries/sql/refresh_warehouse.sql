-- The mart over the results of all transforms.
WITH new_applicants AS ${merge_applicant_history},
new_courses AS ${upsert_courses},
new_qualifications AS ${upsert_qualifications},
new_preferences AS ${rebuild_preference_fact}
FROM ${mart_of_new_tables}
