SELECT {{silver_labels}} FROM ({{silver_build}})
