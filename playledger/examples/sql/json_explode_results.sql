SELECT fetch_id, record_pos, name FROM {{json_project_fields}}
