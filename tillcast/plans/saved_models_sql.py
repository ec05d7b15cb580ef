"""DuckDB reference queries for the saved tree model jobs, run against views of the input tables."""

from tillcast.operators.daily_features import DAILY_FEATURES
from tillcast.plans.features_sql import DAILY_TRAINING_TABLE, NEXT_DAY_ROWS
from tillcast.plans.tills_sql import INGESTED_LINES, TIMESTAMPED_LINES

_FEATURE_ARRAY = f"[{', '.join(DAILY_FEATURES)}]"

# Traverse every tree for each distinct feature vector ``f`` in ``inputs`` and accumulate leaf values by boosting round.
_RUNNING_SUMS = f"""
    splits AS (
        SELECT tree_no, generate_subscripts(threshold, 1) - 1 AS node, unnest(threshold) AS threshold,
               list_position({list(DAILY_FEATURES)}, unnest(split_feature)) AS feature,
               unnest(left_child) AS left_child, unnest(right_child) AS right_child
        FROM saved_trees),
    leaves AS (
        SELECT tree_no, -generate_subscripts(leaf_value, 1) AS node, unnest(leaf_value) AS value FROM saved_trees),
    walk AS (
        SELECT f, unnest((SELECT list(tree_no) FROM saved_trees)) AS tree_no, 0 AS node
        FROM (SELECT DISTINCT f FROM inputs)
        UNION ALL
        SELECT f, tree_no, if(f[feature] <= threshold, left_child, right_child)
        FROM walk JOIN splits USING (tree_no, node)),
    running AS (
        SELECT f, row_number() OVER so_far::INT AS round_no, sum(value) OVER so_far AS prediction
        FROM walk JOIN leaves USING (tree_no, node) WINDOW so_far AS (PARTITION BY f ORDER BY tree_no)),
    scores AS (SELECT f, arg_max(prediction, round_no) AS prediction FROM running GROUP BY f)"""

_TRAINING_INPUTS = (
    f"inputs AS (SELECT *, {_FEATURE_ARRAY} AS f FROM ({DAILY_TRAINING_TABLE}))"
)
_HOLDOUT_INPUTS = f"inputs AS (SELECT *, {_FEATURE_ARRAY} AS f FROM ({DAILY_TRAINING_TABLE}) WHERE split = 'test')"

SCORED_DAYS = f"""
    WITH RECURSIVE {_TRAINING_INPUTS}, {_RUNNING_SUMS}
    SELECT shop_id, item_id, sale_date, split, sales, prediction FROM inputs JOIN scores USING (f)"""

ITEM_ERRORS = f"""
    WITH RECURSIVE {_HOLDOUT_INPUTS}, {_RUNNING_SUMS}
    SELECT item_id, count(*) AS test_rows, sum(sales)::BIGINT AS sales, avg(prediction - sales) AS bias,
           avg(abs(prediction - sales)) AS mae, avg(abs(roll_mean_7 - sales)) AS weekly_mean_mae, item
    FROM inputs JOIN scores USING (f) LEFT JOIN item_dictionary USING (item_id)
    GROUP BY item_id, item"""

NEXT_DAY_FORECASTS = f"""
    WITH RECURSIVE series AS (
        SELECT *, {_FEATURE_ARRAY} AS usual, {_FEATURE_ARRAY.replace("roll_mean", "aligned_mean")} AS aligned
        FROM ({NEXT_DAY_ROWS}) LEFT JOIN item_dictionary USING (item_id)),
    inputs AS (SELECT unnest([usual, aligned]) AS f FROM series), {_RUNNING_SUMS}
    SELECT shop_id, item_id, item, forecast_date, a.prediction, b.prediction AS aligned_prediction
    FROM series JOIN scores a ON a.f = usual JOIN scores b ON b.f = aligned"""

# All sales with a non-null item name, from the till lines and the latest uploads.
KNOWN_SALES = f"""
    SELECT shop_id, item, date_time FROM ({TIMESTAMPED_LINES}) WHERE item IS NOT NULL
    UNION ALL SELECT shop_id, item, date_time FROM ({INGESTED_LINES}) WHERE item IS NOT NULL"""

BAKE_PLAN = f"""
    WITH margins AS (
        SELECT item_id, list(sales - prediction ORDER BY sales - prediction)[(9 * count(*) + 9) // 10] AS quantile
        FROM (WITH RECURSIVE {_HOLDOUT_INPUTS}, {_RUNNING_SUMS} FROM inputs JOIN scores USING (f))
        GROUP BY item_id)
    SELECT shop_id, item_id, forecast_date, aligned_prediction AS prediction, coalesce(quantile, 0) AS margin,
           greatest(0, ceil(round(aligned_prediction + margin, 6)))::BIGINT AS units
    FROM ({NEXT_DAY_FORECASTS}) LEFT JOIN margins USING (item_id)"""

ERROR_CURVE = f"""
    WITH RECURSIVE {_TRAINING_INPUTS}, {_RUNNING_SUMS},
    curve AS (
        SELECT round_no, avg(abs(prediction - sales)) FILTER (split = 'train') AS train_mae,
               avg(abs(prediction - sales)) FILTER (split = 'test') AS test_mae,
               sqrt(avg(pow(prediction - sales, 2)) FILTER (split = 'test')) AS test_rmse
        FROM inputs JOIN running USING (f) GROUP BY round_no),
    tracked AS (SELECT *, (min((test_mae, round_no)) OVER (ORDER BY round_no))[2] AS best FROM curve)
    SELECT * EXCLUDE (best), round_no = max(best) OVER () AS is_best FROM tracked
    WHERE round_no <= ALL (SELECT round_no FROM tracked WHERE round_no = best + 50)"""

_MEAN_SUBSTITUTED_FEATURES = ", ".join(
    f"if(feature = '{name}', avg({name}) OVER same_feature, {name})"
    for name in DAILY_FEATURES
)

FEATURE_IMPORTANCE = f"""
    WITH RECURSIVE cases AS (
        SELECT sales, feature, {_FEATURE_ARRAY} AS usual, [{_MEAN_SUBSTITUTED_FEATURES}] AS blinded
        FROM (SELECT *, unnest({list(DAILY_FEATURES)}) AS feature FROM ({DAILY_TRAINING_TABLE}) WHERE split = 'test')
        WINDOW same_feature AS (PARTITION BY feature)),
    inputs AS (SELECT unnest([usual, blinded]) AS f FROM cases), {_RUNNING_SUMS}
    SELECT feature, avg(abs(sales - b.prediction)) AS mae_without,
           mae_without - avg(abs(sales - a.prediction)) AS mae_increase
    FROM cases JOIN scores a ON a.f = usual JOIN scores b ON b.f = blinded GROUP BY feature"""
