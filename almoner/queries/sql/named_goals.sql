SELECT number::INT AS sdg_goal, sdg_goal_name
FROM range(1, 18) goals(number) LEFT JOIN goal_names ON goal_names.sdg_goal = number
