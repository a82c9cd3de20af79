"""Cash decisions per agent: baselines, reserve, risk band, deposit gate, roll-ups.

All inputs here are daily tables, whose size per agent is bounded by the
calendar; per-agent windows and exact percentiles are therefore safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcast.functions.bands import band_dashboard, band_inclusive
from cashcast.operators.joins import maybe_broadcast
from cashcast.schema import DATE, TARGET_WITHDRAWAL

KEYS = ["agent_id"]
SAFETY_BUFFER = 0.15      # cash reserve = predicted withdrawal x (1 + buffer)
FLOAT_BUFFER = 0.10       # float top-up = predicted deposit x (1 + buffer)
BASELINE_DAYS = 30
BASELINE_MODEL = "Historical Baseline"
BACKTEST_BUFFERS = tuple(range(0, 101, 5))   # percent
NO_DIFFERENCE = 0.005     # half a kobo


def recommended_reserve(prediction, buffer: float = SAFETY_BUFFER):
    col = F.col(prediction) if isinstance(prediction, str) else prediction
    return col * F.lit(1.0 + buffer)


def float_top_up(deposit, buffer: float = FLOAT_BUFFER):
    col = F.col(deposit) if isinstance(deposit, str) else deposit
    return col * F.lit(1.0 + buffer)


def _recent_rank(keys):
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(DATE).desc()))


def agent_baselines(daily: DataFrame, keys: list[str] = KEYS, days: int = BASELINE_DAYS) -> DataFrame:
    """Per agent, in one window pass and one aggregate:

    - ``plan_date``: latest day; ``days``: row count;
    - ``baseline_withdrawal``: mean Withdrawal_Amount of the latest ``days`` rows;
    - ``recent_deposit_mean``: mean positive Deposit_Amount among those rows (0 if none);
    - ``deposit_baseline``: mean of the latest ``days`` positive Deposit_Amount values (0 if none);
    - ``q33``/``q66``: exact percentiles of Withdrawal_Amount over all rows.
    """
    pos = F.col("Deposit_Amount") > 0
    w_pos = Window.partitionBy(*keys).orderBy(pos.desc(), F.col(DATE).desc())
    ranked = daily.select(*keys, DATE, "Withdrawal_Amount", "Deposit_Amount",
                          _recent_rank(keys).alias("_rn"), F.row_number().over(w_pos).alias("_rn_pos"))
    recent = F.col("_rn") <= days
    return ranked.groupBy(*keys).agg(
        F.max(DATE).alias("plan_date"),
        F.count(F.lit(1)).alias("days"),
        F.avg(F.when(recent, F.col("Withdrawal_Amount"))).alias("baseline_withdrawal"),
        F.coalesce(F.avg(F.when(recent & pos, F.col("Deposit_Amount"))), F.lit(0.0)).alias("recent_deposit_mean"),
        F.coalesce(F.avg(F.when(pos & (F.col("_rn_pos") <= days), F.col("Deposit_Amount"))),
                   F.lit(0.0)).alias("deposit_baseline"),
        F.percentile("Withdrawal_Amount", 0.33).alias("q33"),
        F.percentile("Withdrawal_Amount", 0.66).alias("q66"),
    )


def trailing_baseline(keys: list[str] = KEYS, days: int = BASELINE_DAYS):
    """The baseline as each day knew it: the mean withdrawal of that and up to ``days - 1`` earlier rows."""
    w = Window.partitionBy(*keys).orderBy(DATE).rowsBetween(1 - days, 0)
    return F.avg("Withdrawal_Amount").over(w)


def reserve_backtest(daily: DataFrame, keys: list[str] = KEYS, buffers=BACKTEST_BUFFERS) -> DataFrame:
    """Replay the baseline reserve over every past day at each safety buffer (percent).

    Per agent and buffer: on how many days the next day's withdrawals exceeded the
    reserve and by how much in all, and how much of the reserve lay idle on the others.
    """
    replay = daily.select(*keys, F.col(TARGET_WITHDRAWAL).alias("_actual"), trailing_baseline(keys).alias("_baseline"))
    each = replay.withColumn("buffer_pct", F.explode(F.array(*[F.lit(b).cast("bigint") for b in buffers])))
    reserve = F.col("_baseline") * (100 + F.col("buffer_pct")) / 100
    # Rounding takes floating-point noise off differences of exactly half a kobo.
    short = each.withColumn("_short", F.round(F.col("_actual") - reserve, 6))

    def total(amount, where):
        return F.coalesce(F.sum(F.when(where, amount)), F.lit(0.0))

    missing, idle = F.col("_short") > NO_DIFFERENCE, F.col("_short") < -NO_DIFFERENCE
    return short.groupBy(*keys, "buffer_pct").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(missing).alias("short_days"),
        total(F.col("_short"), missing).alias("short_amount"), total(-F.col("_short"), idle).alias("idle_amount"))


def liquidity_plan(daily: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Tomorrow's plan without saved models: the 30-day baseline demand, its
    reserve, the planning-screen risk band, no deposit and no top-up."""
    b = agent_baselines(daily, keys)
    pred = F.col("baseline_withdrawal")
    return b.select(
        *keys, "plan_date", F.lit(BASELINE_MODEL).alias("model_name"),
        pred.alias("predicted_withdrawal"),
        recommended_reserve(pred).alias("recommended_reserve"),
        band_dashboard(pred, F.col("q33"), F.col("q66")).alias("risk_level"),
        F.lit(0.0).alias("predicted_deposit"),
        float_top_up(F.lit(0.0)).alias("float_top_up"),
    )


def overview_kpis(daily: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    b = agent_baselines(daily, keys)
    return b.select(*keys, "baseline_withdrawal",
                    recommended_reserve("baseline_withdrawal").alias("baseline_reserve"),
                    "recent_deposit_mean", "days")


def deposit_baseline_active(daily: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Mean of the latest 30 positive deposit amounts (0 for agents with none)."""
    return agent_baselines(daily, keys).select(*keys, "deposit_baseline")


def gate_deposit(cls, amount):
    """Amount only when the classifier says 1, never negative; otherwise 0."""
    cls = F.col(cls) if isinstance(cls, str) else cls
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(cls == 1, F.greatest(F.lit(0.0), amount)).otherwise(F.lit(0.0))


def two_stage_deposit_naive(daily: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """The deposit gate fed with stand-in model outputs per day: today's deposit
    flag as the class and 2 x 7-day mean - 30-day mean as the amount."""
    cls = F.col("Has_Deposit")
    amount = 2.0 * F.col("Rolling_7_Day_Deposit_Amount") - F.col("Rolling_30_Day_Deposit_Amount")
    return daily.select(*keys, DATE, cls.alias("cls"), amount.alias("amount"),
                        gate_deposit(cls, amount).alias("predicted_deposit"))


def target_quantiles(daily: DataFrame, keys: list[str] = KEYS, target: str = TARGET_WITHDRAWAL,
                     low: float = 0.33, high: float = 0.67) -> DataFrame:
    return daily.groupBy(*keys).agg(F.percentile(target, low).alias("q_low"),
                                    F.percentile(target, high).alias("q_high"))


def risk_labels(daily: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Low / Medium / High by where each day's next-day withdrawal target falls
    among the agent's targets (33rd and 67th percentiles)."""
    w = Window.partitionBy(*keys)
    q_low = F.percentile(TARGET_WITHDRAWAL, 0.33).over(w)
    q_high = F.percentile(TARGET_WITHDRAWAL, 0.67).over(w)
    return daily.select(*keys, DATE, band_inclusive(F.col(TARGET_WITHDRAWAL), q_low, q_high).alias("Liquidity_Risk"))


def prediction_risk(predictions: DataFrame, daily: DataFrame, prediction_col: str = "predicted_withdrawal",
                    keys: list[str] = KEYS) -> DataFrame:
    """Band predictions against each agent's historical next-day targets;
    null for missing or NaN predictions and agents without history."""
    q = target_quantiles(daily, keys)
    pred = F.col(prediction_col)
    pred = F.when(~F.isnan(pred), pred)
    return (predictions.join(q, keys, "left")
            .withColumn("risk_level", band_inclusive(pred, F.col("q_low"), F.col("q_high")))
            .drop("q_low", "q_high"))


def regional_reserve_rollup(plan: DataFrame, agents: DataFrame) -> DataFrame:
    """Per area: planned agents, summed demand and reserve, agents per risk band."""
    areas = agents.select("agent_id", "area").dropDuplicates(["agent_id"])
    j = plan.join(maybe_broadcast(areas), "agent_id", "left")
    return j.groupBy("area").agg(
        F.count(F.lit(1)).alias("agents"),
        F.sum("predicted_withdrawal").alias("total_predicted_withdrawal"),
        F.sum("recommended_reserve").alias("total_reserve"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high"),
        F.count_if(F.col("risk_level") == "MEDIUM").alias("medium"),
        F.count_if(F.col("risk_level") == "LOW").alias("low"),
    )


def area_daily_withdrawals(daily: DataFrame, agents: DataFrame) -> DataFrame:
    """Per area and day: withdrawals, deposits and active agents."""
    areas = agents.select("agent_id", "area").dropDuplicates(["agent_id"])
    j = daily.select("agent_id", DATE, "Withdrawal_Amount", "Deposit_Amount").join(
        maybe_broadcast(areas), "agent_id", "left")
    return j.groupBy("area", DATE).agg(
        F.sum("Withdrawal_Amount").alias("withdrawal_amount"),
        F.sum("Deposit_Amount").alias("deposit_amount"),
        F.count_distinct("agent_id").alias("active_agents"),
    )
