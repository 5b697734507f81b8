SELECT * FROM {{load_winners}}
QUALIFY load_no = max(load_no) OVER (PARTITION BY id)
