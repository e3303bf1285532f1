-- uses: goal_sets
SELECT
    goal_key,
    list_contains(assigned, 1)::INT AS sdg_goal_1,
    list_contains(assigned, 2)::INT AS sdg_goal_2,
    list_contains(assigned, 3)::INT AS sdg_goal_3,
    list_contains(assigned, 4)::INT AS sdg_goal_4,
    list_contains(assigned, 5)::INT AS sdg_goal_5,
    list_contains(assigned, 6)::INT AS sdg_goal_6,
    list_contains(assigned, 7)::INT AS sdg_goal_7,
    list_contains(assigned, 8)::INT AS sdg_goal_8,
    list_contains(assigned, 9)::INT AS sdg_goal_9,
    list_contains(assigned, 10)::INT AS sdg_goal_10,
    list_contains(assigned, 11)::INT AS sdg_goal_11,
    list_contains(assigned, 12)::INT AS sdg_goal_12,
    list_contains(assigned, 13)::INT AS sdg_goal_13,
    list_contains(assigned, 14)::INT AS sdg_goal_14,
    list_contains(assigned, 15)::INT AS sdg_goal_15,
    list_contains(assigned, 16)::INT AS sdg_goal_16,
    list_contains(assigned, 17)::INT AS sdg_goal_17
FROM goal_sets
