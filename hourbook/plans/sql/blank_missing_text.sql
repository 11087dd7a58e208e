SELECT project_id, coalesce(sow_id, '') AS sow_id,
       coalesce(project_classification, '') AS project_classification
FROM project_details
