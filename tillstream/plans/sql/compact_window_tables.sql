SELECT * FROM {{windows}}
