SELECT * FROM {{published}}
