SELECT * FROM {_versions} WHERE update_id IS NULL
