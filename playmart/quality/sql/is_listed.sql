list_contains((SELECT accepted FROM ${accepted_values} WHERE column_name = '$1'), $1)
