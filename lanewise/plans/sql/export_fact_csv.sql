SELECT t_min, c FROM {{counts}}
